-- Clean, upsert the summary and score literal RFM over the merged users.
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
new AS (
    SELECT user_id,
           CAST(count(*) FILTER (WHERE behavior_type = 'pv') AS BIGINT) AS pv_count,
           CAST(count(*) FILTER (WHERE behavior_type = 'fav') AS BIGINT) AS fav_count,
           CAST(count(*) FILTER (WHERE behavior_type = 'cart') AS BIGINT) AS cart_count,
           CAST(count(*) FILTER (WHERE behavior_type = 'buy') AS BIGINT) AS buy_count,
           max(time) FILTER (WHERE behavior_type = 'buy') AS last_buy_time
    FROM ev GROUP BY user_id
),
merged AS (
    SELECT * FROM new
    UNION ALL
    SELECT * FROM stored_user_summary s WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.user_id = s.user_id)
),
s AS (
    SELECT *,
           CAST(COALESCE(date_diff('day', CAST(last_buy_time AS DATE), DATE '2017-12-03'), 999) AS INTEGER) AS R,
           CAST(COALESCE(buy_count, 0) AS BIGINT) AS F
    FROM merged
),
r AS (SELECT *, rank() OVER (ORDER BY R) AS rr, rank() OVER (ORDER BY F DESC) AS fr FROM s),
b AS (SELECT *, CAST(ceil(5.0 * rr / max(rr) OVER ()) AS INTEGER) AS rb,
              CAST(ceil(5.0 * fr / max(fr) OVER ()) AS INTEGER) AS fb FROM r),
lit AS (
    SELECT *, 6 - rb AS R_score, fb AS F_score, fb AS M_score FROM b
),
lit_seg AS (
    SELECT *,
        CASE WHEN R_score IN (1, 2) AND F_score IN (4, 5) AND M_score IN (4, 5) THEN 'high_value'
             WHEN R_score IN (1, 2) AND F_score IN (1, 2, 3) AND M_score IN (1, 2, 3) THEN 'potential'
             WHEN R_score IN (4, 5) AND F_score IN (4, 5) AND M_score IN (4, 5) THEN 'lapsed_high_value'
             WHEN R_score IN (4, 5) AND F_score IN (1, 2) AND M_score IN (1, 2) THEN 'low_value'
             ELSE 'general' END AS segment
    FROM lit
),
cor AS (
    SELECT *, 6 - rb AS R_score, 6 - fb AS F_score, 6 - fb AS M_score FROM b
),
cor_seg AS (
    SELECT *,
        CASE WHEN F = 0 THEN 'never_purchased'
             WHEN R_score IN (4, 5) AND F_score IN (4, 5) AND M_score IN (4, 5) THEN 'high_value'
             WHEN R_score IN (4, 5) AND F_score IN (1, 2, 3) AND M_score IN (1, 2, 3) THEN 'potential'
             WHEN R_score IN (1, 2) AND F_score IN (4, 5) AND M_score IN (4, 5) THEN 'lapsed_high_value'
             WHEN R_score IN (1, 2) AND F_score IN (1, 2) AND M_score IN (1, 2) THEN 'low_value'
             ELSE 'general' END AS segment
    FROM cor
)
SELECT user_id, pv_count, fav_count, cart_count, buy_count, last_buy_time,
       R, F, F AS M, CAST(R_score AS INTEGER) AS R_score, CAST(F_score AS INTEGER) AS F_score,
       CAST(M_score AS INTEGER) AS M_score,
       CAST(R_score AS VARCHAR) || CAST(F_score AS VARCHAR) || CAST(M_score AS VARCHAR) AS RFM_score,
       segment, CASE segment WHEN 'high_value' THEN '高价值用户' WHEN 'potential' THEN '潜力用户'
                    WHEN 'lapsed_high_value' THEN '流失高价值用户' WHEN 'low_value' THEN '低价值用户'
                    WHEN 'never_purchased' THEN '未购买用户' ELSE '一般用户' END AS user_segment
FROM lit_seg
