-- Accounts with events in 24 or more clock hours on end.
WITH ev AS (
    SELECT user_id, item_id, category_id, behavior_type, "timestamp",
           make_timestamp("timestamp" * 1000000) AS time,
           CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS date,
           CAST(hour(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS hour
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
      AND "timestamp" BETWEEN 1511568000 AND 1512345599
),
hours AS (SELECT DISTINCT user_id, "timestamp" // 3600 AS h FROM ev),
islands AS (SELECT user_id, h, h - row_number() OVER (PARTITION BY user_id ORDER BY h) AS island FROM hours),
runs AS (SELECT user_id, count(*) AS n, min(h) AS first_hour FROM islands GROUP BY user_id, island),
longest AS (
    SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, first_hour) = 1
)
SELECT user_id, CAST(n AS INTEGER) AS longest_run, make_timestamp(first_hour * 3600000000) AS run_start,
       count(*) AS events, count(*) FILTER (behavior_type = 'pv') AS pv, count(*) FILTER (behavior_type = 'buy') AS buy,
       COALESCE(CAST(count(*) FILTER (behavior_type = 'pv') AS DOUBLE)
                / nullif((SELECT count(*) FROM ev WHERE behavior_type = 'pv'), 0) * 100, 0.0) AS view_share
FROM longest JOIN ev USING (user_id) WHERE n >= 24 GROUP BY user_id, n, first_hour
