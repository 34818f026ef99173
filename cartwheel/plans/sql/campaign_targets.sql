-- Stored users whose corrected segment's action fires.
WITH s AS (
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
rules(segment, action, share) AS (
    VALUES ('high_value', 'loyalty_care', 0.0), ('lapsed_high_value', 'win_back', 0.01),
           ('never_purchased', 'first_order_push', 0.1), ('potential', 'spend_promotion', 0.0)
),
counts AS (SELECT segment, count(*) AS users FROM cor_seg GROUP BY segment),
total AS (SELECT count(*) AS t FROM stored_user_summary),
fired AS (
    SELECT c.segment, CAST(c.users AS BIGINT) AS users, rules.action
    FROM counts c JOIN rules USING (segment), total
    WHERE c.users > rules.share * total.t
)
SELECT c.user_id, c.segment, fired.action FROM cor_seg c JOIN fired USING (segment)
