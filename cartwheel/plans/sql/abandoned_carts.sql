-- Items put in the cart and not bought at or after the latest time that was done.
WITH ev AS (
    SELECT user_id, item_id, category_id, behavior_type, "timestamp",
           make_timestamp("timestamp" * 1000000) AS time,
           CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS date
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
      AND "timestamp" BETWEEN 1511568000 AND 1512345599
),
carts AS (
    SELECT user_id, item_id, max(time) AS cart_time FROM ev WHERE behavior_type = 'cart' GROUP BY ALL
)
SELECT c.user_id, c.item_id, c.cart_time,
       EXISTS (SELECT 1 FROM ev b WHERE b.user_id = c.user_id AND b.item_id = c.item_id
               AND b.behavior_type = 'buy' AND b.time < c.cart_time) AS bought_before,
       (SELECT count(*) FROM ev v WHERE v.user_id = c.user_id AND v.item_id = c.item_id
        AND v.behavior_type = 'pv' AND v.time > c.cart_time) AS views_after
FROM carts c
WHERE NOT EXISTS (SELECT 1 FROM ev b WHERE b.user_id = c.user_id AND b.item_id = c.item_id
                  AND b.behavior_type = 'buy' AND b.time >= c.cart_time)
