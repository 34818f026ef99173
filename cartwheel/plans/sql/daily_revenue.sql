-- Purchases, unpriced purchases, revenue and buyers per day, at the price that held.
WITH ev AS (
    SELECT user_id, item_id, category_id, behavior_type, "timestamp",
           make_timestamp("timestamp" * 1000000) AS time,
           CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS date
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
      AND "timestamp" BETWEEN 1511568000 AND 1512345599
),
priced AS (
    SELECT b.user_id, b.date, p.price_cents
    FROM (SELECT * FROM ev WHERE behavior_type = 'buy') b
    ASOF LEFT JOIN (SELECT item_id AS item, valid_from, price_cents FROM item_prices) p
        ON b.item_id = p.item AND b.time >= p.valid_from
),
sold AS (
    SELECT date, count(*) AS purchases, count(*) - count(price_cents) AS unpriced,
           COALESCE(sum(price_cents), 0) AS revenue, count(DISTINCT user_id) AS buyers
    FROM priced GROUP BY date
)
SELECT date, CAST(COALESCE(purchases, 0) AS BIGINT) AS purchases,
       CAST(COALESCE(unpriced, 0) AS BIGINT) AS unpriced,
       CAST(COALESCE(revenue, 0) AS BIGINT) AS revenue_cents,
       CAST(COALESCE(buyers, 0) AS BIGINT) AS buyers,
       COALESCE(CAST(revenue AS DOUBLE) / buyers, 0.0) AS revenue_per_buyer
FROM (SELECT DISTINCT date FROM ev) LEFT JOIN sold USING (date)
