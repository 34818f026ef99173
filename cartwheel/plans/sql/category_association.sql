-- Buyers of each two categories bought by the same user, with confidence and lift.
WITH ev AS (
    SELECT user_id, item_id, category_id, behavior_type, "timestamp",
           make_timestamp("timestamp" * 1000000) AS time,
           CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS date
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
      AND "timestamp" BETWEEN 1511568000 AND 1512345599
),
bought AS (
    SELECT DISTINCT user_id, category_id FROM ev WHERE behavior_type = 'buy' AND category_id IS NOT NULL
),
buyers AS (SELECT category_id, count(*) AS n FROM bought GROUP BY category_id),
pairs AS (
    SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS both_n
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.category_id < b.category_id
    GROUP BY ALL
)
SELECT category_a, category_b, a.n AS buyers_a, b.n AS buyers_b, both_n AS buyers_both,
       CAST(both_n AS DOUBLE) / a.n AS confidence_ab, CAST(both_n AS DOUBLE) / b.n AS confidence_ba,
       CAST(both_n AS DOUBLE) * (SELECT count(DISTINCT user_id) FROM bought) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN buyers a ON a.category_id = category_a JOIN buyers b ON b.category_id = category_b
