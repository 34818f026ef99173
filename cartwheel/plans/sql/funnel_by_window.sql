-- Four funnel steps with rates per report request.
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
sel AS (
    SELECT w.request_id, ev.*
    FROM report_windows w JOIN ev ON ev.date BETWEEN w.start_date AND w.end_date
),
steps(step_no, step) AS (VALUES (1, 'pv'), (2, 'fav'), (3, 'cart'), (4, 'buy')),
u AS (
    SELECT w.request_id, s.step_no, s.step,
           (SELECT count(DISTINCT user_id) FROM sel WHERE sel.request_id = w.request_id
                                                    AND sel.behavior_type = s.step) AS users
    FROM report_windows w, steps s
),
fr AS (
    SELECT *, lag(users) OVER (PARTITION BY request_id ORDER BY step_no) AS prev FROM u
)
SELECT request_id, CAST(step_no AS INTEGER) AS step_no, step, CAST(users AS BIGINT) AS users,
       CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0 ELSE CAST(users AS DOUBLE) / prev * 100 END AS rate
FROM fr
