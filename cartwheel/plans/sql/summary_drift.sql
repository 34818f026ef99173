-- Users whose stored summary differs from the recomputed one.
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
new AS (
    SELECT user_id,
           CAST(count(*) FILTER (WHERE behavior_type = 'pv') AS BIGINT) AS pv_count,
           CAST(count(*) FILTER (WHERE behavior_type = 'fav') AS BIGINT) AS fav_count,
           CAST(count(*) FILTER (WHERE behavior_type = 'cart') AS BIGINT) AS cart_count,
           CAST(count(*) FILTER (WHERE behavior_type = 'buy') AS BIGINT) AS buy_count,
           max(time) FILTER (WHERE behavior_type = 'buy') AS last_buy_time
    FROM ev GROUP BY user_id
)
SELECT COALESCE(s.user_id, n.user_id) AS user_id,
       CASE WHEN s.user_id IS NULL THEN 'only_log' WHEN n.user_id IS NULL THEN 'only_stored'
            ELSE 'changed' END AS status,
       s.buy_count AS stored_buy_count, n.buy_count AS new_buy_count
FROM stored_user_summary s FULL OUTER JOIN new n ON s.user_id = n.user_id
WHERE s.user_id IS NULL OR n.user_id IS NULL
   OR s.pv_count IS DISTINCT FROM n.pv_count OR s.fav_count IS DISTINCT FROM n.fav_count
   OR s.cart_count IS DISTINCT FROM n.cart_count OR s.buy_count IS DISTINCT FROM n.buy_count
   OR s.last_buy_time IS DISTINCT FROM n.last_buy_time
