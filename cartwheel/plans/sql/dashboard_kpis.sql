-- Users, views, purchases, conversion and retention per report request.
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
sel AS (
    SELECT w.request_id, ev.*
    FROM report_windows w JOIN ev ON ev.date BETWEEN w.start_date AND w.end_date
),
days AS (SELECT DISTINCT request_id, user_id, date FROM sel),
firsts AS (SELECT request_id, user_id, min(date) AS first_date FROM days GROUP BY ALL),
ret AS (
    SELECT f.request_id, count(*) AS users, count(d.user_id) AS retained
    FROM firsts f LEFT JOIN days d
      ON d.request_id = f.request_id AND d.user_id = f.user_id AND d.date = f.first_date + 1
    GROUP BY f.request_id
),
c AS (SELECT request_id, count(*) FILTER (WHERE behavior_type = 'pv') AS pv,
             count(*) FILTER (WHERE behavior_type = 'buy') AS buy FROM sel GROUP BY request_id)
SELECT w.request_id, w.start_date, w.end_date,
       CAST(COALESCE(ret.users, 0) AS BIGINT) AS total_users,
       CAST(COALESCE(c.pv, 0) AS BIGINT) AS total_pv, CAST(COALESCE(c.buy, 0) AS BIGINT) AS total_buy,
       CASE WHEN COALESCE(c.pv, 0) = 0 THEN 0.0 ELSE CAST(c.buy AS DOUBLE) / c.pv * 100 END AS conversion,
       CASE WHEN COALESCE(ret.users, 0) = 0 THEN 0.0 ELSE CAST(ret.retained AS DOUBLE) / ret.users * 100 END AS retention
FROM report_windows w LEFT JOIN ret USING (request_id) LEFT JOIN c USING (request_id)
