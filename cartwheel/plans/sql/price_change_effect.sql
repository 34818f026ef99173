-- Views and purchases in the day before and the day after each price change.
WITH ev AS (
    SELECT user_id, item_id, category_id, behavior_type, "timestamp",
           make_timestamp("timestamp" * 1000000) AS time,
           CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS date,
           CAST(hour(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS hour
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
      AND "timestamp" BETWEEN 1511568000 AND 1512345599
),
history AS (
    SELECT item_id, valid_from, price_cents, lag(price_cents) OVER (PARTITION BY item_id ORDER BY valid_from) AS old
    FROM item_prices
),
changes AS (
    SELECT * FROM history
    WHERE old <> price_cents AND valid_from BETWEEN TIMESTAMP '2017-11-26 00:00:00' AND TIMESTAMP '2017-12-03 00:00:00'
)
SELECT c.item_id, c.valid_from, c.old AS old_price_cents, c.price_cents AS new_price_cents,
       count(*) FILTER (behavior_type = 'pv' AND time < valid_from) AS views_before,
       count(*) FILTER (behavior_type = 'pv' AND time >= valid_from) AS views_after,
       count(*) FILTER (behavior_type = 'buy' AND time < valid_from) AS purchases_before,
       count(*) FILTER (behavior_type = 'buy' AND time >= valid_from) AS purchases_after
FROM changes c LEFT JOIN ev ON ev.item_id = c.item_id
     AND ev.time >= c.valid_from - INTERVAL 1 DAY AND ev.time < c.valid_from + INTERVAL 1 DAY
GROUP BY c.item_id, c.valid_from, c.old, c.price_cents
