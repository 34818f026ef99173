-- Headline numbers as display strings; percentages rounded half up on exact counts.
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
ret AS (SELECT count(*) AS users,
               count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ev e WHERE e.user_id = f.user_id
                                              AND e.date = f.first_date + 1)) AS retained
        FROM firsts f),
c AS (SELECT count(*) FILTER (WHERE behavior_type = 'pv') AS pv,
             count(*) FILTER (WHERE behavior_type = 'buy') AS buy FROM ev),
h AS (SELECT users, pv, buy,
             CASE WHEN pv = 0 THEN 0 ELSE (20000 * buy + pv) // (2 * pv) END AS conv_h,
             CASE WHEN users = 0 THEN 0 ELSE (20000 * retained + users) // (2 * users) END AS ret_h
      FROM ret, c)
SELECT format('{:,}', users) AS total_users, format('{:,}', pv) AS total_pv,
       format('{:,}', buy) AS total_buy,
       CAST(conv_h // 100 AS VARCHAR) || '.' || lpad(CAST(conv_h % 100 AS VARCHAR), 2, '0') || '%' AS conversion,
       CAST(ret_h // 100 AS VARCHAR) || '.' || lpad(CAST(ret_h % 100 AS VARCHAR), 2, '0') || '%' AS retention
FROM h
