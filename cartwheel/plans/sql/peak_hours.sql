-- Busiest hour for pv and buy, earliest hour on ties.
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
c AS (SELECT behavior_type, hour, count(*) AS n FROM ev
      WHERE behavior_type IN ('pv', 'buy') GROUP BY behavior_type, hour)
SELECT behavior_type, CAST(hour AS INTEGER) AS peak_hour, CAST(n AS BIGINT) AS n
FROM c QUALIFY row_number() OVER (PARTITION BY behavior_type ORDER BY n DESC, hour) = 1
