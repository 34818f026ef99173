-- What each corrected segment of the stored users does: activity, purchase peak, best sellers.
WITH ev AS (
    SELECT user_id, item_id, category_id, behavior_type, "timestamp",
           make_timestamp("timestamp" * 1000000) AS time,
           CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS date,
           CAST(hour(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS hour
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
      AND "timestamp" BETWEEN 1511568000 AND 1512345599
),
s AS (
    SELECT user_id, COALESCE(date_diff('day', CAST(last_buy_time AS DATE), DATE '2017-12-03'), 999) AS R,
           COALESCE(buy_count, 0) AS F
    FROM stored_user_summary
),
r AS (SELECT *, rank() OVER (ORDER BY R) AS rr, rank() OVER (ORDER BY F DESC) AS fr FROM s),
b AS (
    SELECT *, 6 - (5 * rr + max(rr) OVER () - 1) // max(rr) OVER () AS rs,
           6 - (5 * fr + max(fr) OVER () - 1) // max(fr) OVER () AS fs
    FROM r
),
users AS (
    SELECT user_id, CASE WHEN F = 0 THEN 'never_purchased' WHEN rs >= 4 AND fs >= 4 THEN 'high_value'
                         WHEN rs >= 4 AND fs <= 3 THEN 'potential' WHEN rs <= 2 AND fs >= 4 THEN 'lapsed_high_value'
                         WHEN rs <= 2 AND fs <= 2 THEN 'low_value' ELSE 'general' END AS segment
    FROM b
),
acts AS (SELECT segment, ev.* FROM ev JOIN users USING (user_id)),
peaks AS (
    SELECT segment, hour FROM (SELECT segment, hour, count(*) AS n FROM acts WHERE behavior_type = 'buy' GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY segment ORDER BY n DESC, hour) = 1
),
best AS (
    SELECT segment, list(category_id ORDER BY n DESC, category_id)[:3] AS top
    FROM (SELECT segment, category_id, count(*) AS n FROM acts
          WHERE behavior_type = 'buy' AND category_id IS NOT NULL GROUP BY ALL)
    GROUP BY segment
),
totals AS (
    SELECT segment, count(DISTINCT user_id) AS active, count(*) FILTER (behavior_type = 'pv') AS pv,
           count(*) FILTER (behavior_type = 'buy') AS buy
    FROM acts GROUP BY segment
)
SELECT u.segment, count(*) AS users, COALESCE(any_value(t.active), 0) AS active_users, COALESCE(any_value(t.pv), 0) AS pv,
       COALESCE(any_value(t.buy), 0) AS buy, any_value(p.hour) AS buy_peak, COALESCE(any_value(b.top), []) AS top_categories
FROM users u LEFT JOIN totals t USING (segment) LEFT JOIN peaks p USING (segment) LEFT JOIN best b USING (segment)
GROUP BY u.segment
