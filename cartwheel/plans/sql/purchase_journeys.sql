-- Events of a user in a category up to each purchase there, since the purchase before.
WITH ev AS (
    SELECT user_id, item_id, category_id, behavior_type, "timestamp",
           make_timestamp("timestamp" * 1000000) AS time,
           CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS date,
           CAST(hour(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS hour
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
      AND "timestamp" BETWEEN 1511568000 AND 1512345599
),
known AS (SELECT * FROM ev WHERE category_id IS NOT NULL AND behavior_type IN ('pv', 'fav', 'cart', 'buy')),
placed AS (
    SELECT *, min(CASE WHEN behavior_type = 'buy' THEN "timestamp" END) OVER (
        PARTITION BY user_id, category_id ORDER BY "timestamp" RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ends
    FROM known
)
SELECT user_id, category_id, make_timestamp(ends * 1000000) AS buy_time,
       count(*) FILTER (behavior_type = 'buy') AS purchases, count(*) FILTER (behavior_type = 'pv') AS views,
       count(DISTINCT item_id) FILTER (behavior_type = 'pv') AS items_viewed,
       count(*) FILTER (behavior_type = 'fav') AS favs, count(*) FILTER (behavior_type = 'cart') AS carts,
       ends - min("timestamp") AS seconds_to_buy
FROM placed WHERE ends IS NOT NULL GROUP BY user_id, category_id, ends
