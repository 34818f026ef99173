-- Share of each first-date cohort active again k = 1..7 days after its first day, as far as
-- the log goes.
WITH ev AS (
    SELECT user_id, item_id, category_id, behavior_type, "timestamp",
           make_timestamp("timestamp" * 1000000) AS time,
           CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS date,
           CAST(hour(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS hour,
           CASE behavior_type WHEN 'pv' THEN '浏览' WHEN 'fav' THEN '收藏'
                              WHEN 'cart' THEN '加购' WHEN 'buy' THEN '购买' END AS behavior_name
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
      AND "timestamp" BETWEEN 1511568000 AND 1512345599
),
firsts AS (SELECT user_id, min(date) AS first_date FROM ev GROUP BY user_id),
cohorts AS (SELECT first_date, count(*) AS users FROM firsts GROUP BY first_date),
days AS (SELECT DISTINCT user_id, date FROM ev),
later AS (
    SELECT f.first_date, CAST(date_diff('day', f.first_date, d.date) AS INTEGER) AS day,
           count(*) AS retained
    FROM firsts f JOIN days d USING (user_id)
    WHERE date_diff('day', f.first_date, d.date) BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT c.first_date, CAST(k.day AS INTEGER) AS day, CAST(c.users AS BIGINT) AS users,
       CAST(COALESCE(l.retained, 0) AS BIGINT) AS retained,
       CAST(COALESCE(l.retained, 0) AS DOUBLE) / c.users * 100 AS retention
FROM cohorts c CROSS JOIN (SELECT range AS day FROM range(1, 8)) k
LEFT JOIN later l ON l.first_date = c.first_date AND l.day = k.day
WHERE c.first_date + CAST(k.day AS INTEGER) <= (SELECT max(date) FROM ev)
