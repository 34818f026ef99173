-- Distinct users per step, step rates and the rounded purchase alert.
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
steps(step_no, step, step_name) AS (
    VALUES (1, 'pv', '浏览'), (2, 'fav', '收藏'), (3, 'cart', '加购'), (4, 'buy', '购买')
),
u AS (
    SELECT s.step_no, s.step, s.step_name,
           CAST(count(DISTINCT ev.user_id) AS BIGINT) AS users
    FROM steps s LEFT JOIN ev ON ev.behavior_type = s.step
    GROUP BY s.step_no, s.step, s.step_name
),
p AS (SELECT *, lag(users) OVER (ORDER BY step_no) AS prev FROM u)
SELECT CAST(step_no AS INTEGER) AS step_no, step, step_name, users,
       CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0
            ELSE CAST(users AS DOUBLE) / prev * 100 END AS rate,
       CASE WHEN step_no = 4 THEN (prev = 0 OR (20000 * users + prev) // (2 * prev) < 500)
            ELSE false END AS alert
FROM p
