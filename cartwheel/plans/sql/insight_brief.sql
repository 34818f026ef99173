-- Every fact handed to the insight writer, one row per report request.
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
             count(*) FILTER (WHERE behavior_type = 'buy') AS buy FROM sel GROUP BY request_id),
steps(step_no, step) AS (VALUES (1, 'pv'), (2, 'fav'), (3, 'cart'), (4, 'buy')),
u AS (
    SELECT w.request_id, s.step_no, s.step,
           (SELECT count(DISTINCT user_id) FROM sel WHERE sel.request_id = w.request_id
                                                    AND sel.behavior_type = s.step) AS users
    FROM report_windows w, steps s
),
fr AS (
    SELECT *, lag(users) OVER (PARTITION BY request_id ORDER BY step_no) AS prev FROM u
),
fl AS (
    SELECT request_id, list(CAST(users AS BIGINT) ORDER BY step_no) AS funnel_users,
           list(CASE WHEN prev = 0 THEN 0.0 ELSE CAST(users AS DOUBLE) / prev * 100 END ORDER BY step_no)
               FILTER (WHERE step_no > 1) AS funnel_rates
    FROM fr GROUP BY request_id
),
bh AS (SELECT request_id, hour, count(*) AS n FROM sel WHERE behavior_type = 'buy' GROUP BY ALL),
bp AS (SELECT request_id, CAST(hour AS INTEGER) AS buy_peak FROM bh
       QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY n DESC, hour) = 1),
tc AS (
    SELECT request_id, category_id, count(*) AS purchases FROM sel
    WHERE behavior_type = 'buy' AND category_id IS NOT NULL GROUP BY ALL
),
top3 AS (
    SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY purchases DESC, category_id)
                            AS INTEGER) AS position, category_id, CAST(purchases AS BIGINT) AS purchases
    FROM tc QUALIFY position <= 3
),
tl AS (SELECT request_id, list(category_id ORDER BY position) AS top_categories FROM top3 GROUP BY request_id),
s AS (
    SELECT *,
           CAST(COALESCE(date_diff('day', CAST(last_buy_time AS DATE), DATE '2017-12-03'), 999) AS INTEGER) AS R,
           CAST(COALESCE(buy_count, 0) AS BIGINT) AS F
    FROM stored_user_summary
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
),
hv AS (SELECT CASE WHEN count(*) = 0 THEN 0.0
                   ELSE CAST(count(*) FILTER (WHERE segment = 'high_value') AS DOUBLE) / count(*) * 100 END AS high_value_ratio
       FROM lit_seg)
SELECT w.request_id, w.start_date, w.end_date,
       CAST(COALESCE(ret.users, 0) AS BIGINT) AS total_users,
       CAST(COALESCE(c.pv, 0) AS BIGINT) AS total_pv, CAST(COALESCE(c.buy, 0) AS BIGINT) AS total_buy,
       CASE WHEN COALESCE(c.pv, 0) = 0 THEN 0.0 ELSE CAST(c.buy AS DOUBLE) / c.pv * 100 END AS conversion,
       CASE WHEN COALESCE(ret.users, 0) = 0 THEN 0.0 ELSE CAST(ret.retained AS DOUBLE) / ret.users * 100 END AS retention,
       fl.funnel_users, fl.funnel_rates, bp.buy_peak,
       COALESCE(tl.top_categories, CAST([] AS BIGINT[])) AS top_categories, hv.high_value_ratio
FROM report_windows w LEFT JOIN ret USING (request_id) LEFT JOIN c USING (request_id)
     LEFT JOIN fl USING (request_id) LEFT JOIN bp USING (request_id) LEFT JOIN tl USING (request_id), hv
