-- Three best-selling categories per report request.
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
tc AS (
    SELECT request_id, category_id, count(*) AS purchases FROM sel
    WHERE behavior_type = 'buy' AND category_id IS NOT NULL GROUP BY ALL
),
top3 AS (
    SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY purchases DESC, category_id)
                            AS INTEGER) AS position, category_id, CAST(purchases AS BIGINT) AS purchases
    FROM tc QUALIFY position <= 3
)
SELECT * FROM top3
