-- Daily active users and first-seen users.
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
firsts AS (SELECT user_id, min(date) AS first_date FROM ev GROUP BY user_id),
days AS (SELECT DISTINCT user_id, date FROM ev)
SELECT d.date, CAST(count(*) AS BIGINT) AS active_users,
       CAST(count(*) FILTER (WHERE d.date = f.first_date) AS BIGINT) AS new_users
FROM days d JOIN firsts f USING (user_id) GROUP BY d.date
