-- Users active again on the day after their first active day.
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
flags AS (SELECT f.user_id, EXISTS (SELECT 1 FROM ev e WHERE e.user_id = f.user_id
                                    AND e.date = f.first_date + 1) AS retained FROM firsts f)
SELECT CAST(count(*) AS BIGINT) AS users, CAST(count(*) FILTER (WHERE retained) AS BIGINT) AS retained,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE CAST(count(*) FILTER (WHERE retained) AS DOUBLE) / count(*) * 100 END AS retention
FROM flags
