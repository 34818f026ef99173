-- Visits of each user: a pause of more than 1800 seconds starts a new one.
WITH ev AS (
    SELECT user_id, item_id, category_id, behavior_type, "timestamp",
           make_timestamp("timestamp" * 1000000) AS time,
           CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS date
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
      AND "timestamp" BETWEEN 1511568000 AND 1512345599
),
marked AS (
    SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER u <= 1800 THEN 0 ELSE 1 END AS starts
    FROM ev WINDOW u AS (PARTITION BY user_id ORDER BY "timestamp")
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY "timestamp") AS session_no
    FROM marked
)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(time) AS start_time, max(time) AS end_time,
       count(*) AS events, count(*) FILTER (behavior_type = 'pv') AS pv,
       count(*) FILTER (behavior_type = 'fav') AS fav, count(*) FILTER (behavior_type = 'cart') AS cart,
       count(*) FILTER (behavior_type = 'buy') AS buy
FROM numbered GROUP BY user_id, session_no
