-- All that the dashboard page shows for each date-range request.
WITH ev AS (
    SELECT user_id, item_id, category_id, behavior_type, "timestamp",
           CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS date,
           CAST(hour(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS hour
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
      AND "timestamp" BETWEEN 1511568000 AND 1512345599
),
sel AS (
    SELECT w.request_id, ev.* FROM report_windows w JOIN ev ON ev.date BETWEEN w.start_date AND w.end_date
),
totals AS (
    SELECT request_id, count(DISTINCT user_id) AS users, count(*) FILTER (behavior_type = 'pv') AS pv,
           count(*) FILTER (behavior_type = 'buy') AS buy,
           [count(DISTINCT user_id) FILTER (behavior_type = 'pv'), count(DISTINCT user_id) FILTER (behavior_type = 'fav'),
            count(DISTINCT user_id) FILTER (behavior_type = 'cart'), count(DISTINCT user_id) FILTER (behavior_type = 'buy')]
               AS steps
    FROM sel GROUP BY request_id
),
firsts AS (SELECT request_id, user_id, min(date) AS first_date FROM sel GROUP BY ALL),
retained AS (
    SELECT f.request_id, count(*) AS n FROM firsts f
    WHERE EXISTS (SELECT 1 FROM sel s WHERE s.request_id = f.request_id AND s.user_id = f.user_id
                  AND s.date = f.first_date + 1)
    GROUP BY f.request_id
),
hours AS (
    SELECT request_id, list({'hour': hour, 'pv': pv, 'fav': fav, 'cart': cart, 'buy': buy} ORDER BY hour) AS hours
    FROM (SELECT request_id, hour, count(*) FILTER (behavior_type = 'pv') AS pv,
                 count(*) FILTER (behavior_type = 'fav') AS fav, count(*) FILTER (behavior_type = 'cart') AS cart,
                 count(*) FILTER (behavior_type = 'buy') AS buy
          FROM sel WHERE behavior_type IN ('pv', 'fav', 'cart', 'buy') GROUP BY ALL)
    GROUP BY request_id
),
sold AS (
    SELECT request_id, category_id, count(*) AS n FROM sel
    WHERE behavior_type = 'buy' AND category_id IS NOT NULL GROUP BY ALL
),
best AS (
    SELECT request_id, list({'category_id': category_id, 'purchases': n} ORDER BY n DESC, category_id)[:5] AS top
    FROM sold GROUP BY request_id
),
shown AS (
    SELECT request_id, list({'user_id': user_id, 'item_id': item_id, 'category_id': category_id,
                             'behavior_type': behavior_type, 'timestamp': "timestamp"} ORDER BY n) AS preview
    FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY "timestamp", user_id, item_id,
                                       category_id NULLS FIRST, behavior_type NULLS FIRST) AS n FROM sel)
    WHERE n <= 100 GROUP BY request_id
),
-- The literal segments of the stored users.
stored AS (
    SELECT COALESCE(date_diff('day', CAST(last_buy_time AS DATE), DATE '2017-12-03'), 999) AS R,
           COALESCE(buy_count, 0) AS F
    FROM stored_user_summary
),
ranked AS (SELECT *, rank() OVER (ORDER BY R) AS rr, rank() OVER (ORDER BY F DESC) AS fr FROM stored),
scored AS (
    SELECT 6 - (5 * rr + max(rr) OVER () - 1) // max(rr) OVER () AS rs,
           (5 * fr + max(fr) OVER () - 1) // max(fr) OVER () AS fs
    FROM ranked
),
sizes AS (
    SELECT CASE WHEN rs <= 2 AND fs >= 4 THEN 'high_value' WHEN rs <= 2 AND fs <= 3 THEN 'potential'
                WHEN rs >= 4 AND fs >= 4 THEN 'lapsed_high_value' WHEN rs >= 4 AND fs <= 2 THEN 'low_value'
                ELSE 'general' END AS segment, count(*) AS users
    FROM scored GROUP BY ALL
)
SELECT w.request_id, w.start_date, w.end_date, COALESCE(t.users, 0) AS total_users, COALESCE(t.pv, 0) AS total_pv,
       COALESCE(t.buy, 0) AS total_buy,
       CASE WHEN COALESCE(t.pv, 0) = 0 THEN 0.0 ELSE CAST(t.buy AS DOUBLE) / t.pv * 100 END AS conversion,
       COALESCE(CAST(r.n AS DOUBLE) / t.users * 100, 0.0) AS retention,
       COALESCE(t.steps, [0, 0, 0, 0]) AS funnel_users, COALESCE(h.hours, []) AS hours,
       COALESCE(b.top, []) AS top_categories,
       (SELECT list({'segment': segment, 'users': users} ORDER BY users DESC, segment) FROM sizes) AS segments,
       COALESCE(s.preview, []) AS preview
FROM report_windows w LEFT JOIN totals t USING (request_id) LEFT JOIN retained r USING (request_id)
LEFT JOIN hours h USING (request_id) LEFT JOIN best b USING (request_id) LEFT JOIN shown s USING (request_id)
