-- RFM scores (5 is best) and segments of every user, with M the cents spent.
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
spent AS (SELECT user_id, sum(price_cents) AS cents FROM priced GROUP BY user_id),
users AS (
    SELECT user_id,
           CAST(COALESCE(date_diff('day', max(date) FILTER (behavior_type = 'buy'), DATE '2017-12-03'), 999)
                AS INTEGER) AS R,
           count(*) FILTER (behavior_type = 'buy') AS F
    FROM ev GROUP BY user_id
),
vals AS (SELECT user_id, R, F, CAST(COALESCE(cents, 0) AS BIGINT) AS M FROM users LEFT JOIN spent USING (user_id)),
ranked AS (
    SELECT *, rank() OVER (ORDER BY R) AS rr, rank() OVER (ORDER BY F DESC) AS fr, rank() OVER (ORDER BY M DESC) AS mr
    FROM vals
),
scored AS (
    SELECT *, CAST(6 - (5 * rr + max(rr) OVER () - 1) // max(rr) OVER () AS INTEGER) AS rs,
           CAST(6 - (5 * fr + max(fr) OVER () - 1) // max(fr) OVER () AS INTEGER) AS fs,
           CAST(6 - (5 * mr + max(mr) OVER () - 1) // max(mr) OVER () AS INTEGER) AS ms
    FROM ranked
)
SELECT user_id, R, F, M, rs AS R_score, fs AS F_score, ms AS M_score,
       CASE WHEN F = 0 THEN 'never_purchased'
            WHEN rs >= 4 AND fs >= 4 AND ms >= 4 THEN 'high_value'
            WHEN rs >= 4 AND fs <= 3 AND ms <= 3 THEN 'potential'
            WHEN rs <= 2 AND fs >= 4 AND ms >= 4 THEN 'lapsed_high_value'
            WHEN rs <= 2 AND fs <= 2 AND ms <= 2 THEN 'low_value'
            ELSE 'general' END AS segment
FROM scored
