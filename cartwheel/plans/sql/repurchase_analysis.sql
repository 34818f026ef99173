-- Buyers who buy again on another day, overall and within each category.
WITH ev AS (
    SELECT user_id, item_id, category_id, behavior_type, "timestamp",
           make_timestamp("timestamp" * 1000000) AS time,
           CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS date
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
      AND "timestamp" BETWEEN 1511568000 AND 1512345599
),
days AS (SELECT DISTINCT user_id, category_id, date FROM ev WHERE behavior_type = 'buy'),
numbered AS (
    SELECT 'all' AS scope, CAST(NULL AS BIGINT) AS category_id, user_id, date,
           row_number() OVER (PARTITION BY user_id ORDER BY date) AS n
    FROM (SELECT DISTINCT user_id, date FROM days)
    UNION ALL
    SELECT 'category', category_id, user_id, date,
           row_number() OVER (PARTITION BY user_id, category_id ORDER BY date)
    FROM days WHERE category_id IS NOT NULL
),
users AS (
    SELECT scope, category_id, user_id, min(date) FILTER (n = 1) AS first_day, min(date) FILTER (n = 2) AS second_day
    FROM numbered GROUP BY ALL
),
scopes AS (SELECT 'all' AS scope, CAST(NULL AS BIGINT) AS category_id
           UNION SELECT scope, category_id FROM users)
SELECT s.scope, s.category_id, count(user_id) AS buyers, count(second_day) AS repeat_buyers,
       CASE WHEN count(user_id) = 0 THEN 0.0 ELSE CAST(count(second_day) AS DOUBLE) / count(user_id) * 100 END
           AS repurchase_rate,
       avg(date_diff('day', first_day, second_day)) AS days_to_second
FROM scopes s LEFT JOIN users u ON u.scope = s.scope AND u.category_id IS NOT DISTINCT FROM s.category_id
GROUP BY s.scope, s.category_id
