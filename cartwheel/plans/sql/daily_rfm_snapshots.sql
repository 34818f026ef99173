-- Literal segment sizes per as-of day, using only events dated up to that day.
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
days AS (SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2017-11-25', DATE '2017-12-03', INTERVAL 1 DAY) t(d)),
u AS (
    SELECT days.as_of, ev.user_id,
           CAST(COALESCE(date_diff('day', max(ev.date) FILTER (WHERE ev.behavior_type = 'buy'), days.as_of), 999) AS INTEGER) AS R,
           count(*) FILTER (WHERE ev.behavior_type = 'buy') AS F
    FROM days JOIN ev ON ev.date <= days.as_of
    GROUP BY days.as_of, ev.user_id
),
r AS (SELECT *, rank() OVER (PARTITION BY as_of ORDER BY R) AS rr,
             rank() OVER (PARTITION BY as_of ORDER BY F DESC) AS fr FROM u),
b AS (SELECT *, 6 - CAST(ceil(5.0 * rr / max(rr) OVER (PARTITION BY as_of)) AS INTEGER) AS R_score,
             CAST(ceil(5.0 * fr / max(fr) OVER (PARTITION BY as_of)) AS INTEGER) AS F_score FROM r),
seg AS (
    SELECT as_of,
        CASE WHEN R_score IN (1, 2) AND F_score IN (4, 5) THEN 'high_value'
             WHEN R_score IN (1, 2) AND F_score IN (1, 2, 3) THEN 'potential'
             WHEN R_score IN (4, 5) AND F_score IN (4, 5) THEN 'lapsed_high_value'
             WHEN R_score IN (4, 5) AND F_score IN (1, 2) THEN 'low_value'
             ELSE 'general' END AS segment
    FROM b
)
SELECT as_of, segment, CAST(count(*) AS BIGINT) AS users FROM seg GROUP BY ALL
