-- Every raw row by the first cleaning rule that drops it, or kept.
WITH r AS (
    SELECT CASE
        WHEN "timestamp" IS NULL OR "timestamp" > 253402300799 THEN 'no_time'
        WHEN "timestamp" < 1511568000 THEN 'before_window'
        WHEN "timestamp" > 1512345599 THEN 'after_window'
        WHEN user_id IS NULL THEN 'missing_user'
        WHEN item_id IS NULL THEN 'missing_item'
        ELSE 'kept' END AS reason
    FROM behavior_log
), reasons(reason) AS (
    VALUES ('no_time'), ('before_window'), ('after_window'), ('missing_user'), ('missing_item'), ('kept')
)
SELECT reasons.reason, CAST(count(r.reason) AS BIGINT) AS n
FROM reasons LEFT JOIN r ON r.reason = reasons.reason
GROUP BY reasons.reason
