-- Per user, whether each known behaviour occurs.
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
)
SELECT user_id,
       count(*) FILTER (WHERE behavior_type = 'pv') > 0 AS has_pv,
       count(*) FILTER (WHERE behavior_type = 'fav') > 0 AS has_fav,
       count(*) FILTER (WHERE behavior_type = 'cart') > 0 AS has_cart,
       count(*) FILTER (WHERE behavior_type = 'buy') > 0 AS has_buy
FROM ev GROUP BY user_id
