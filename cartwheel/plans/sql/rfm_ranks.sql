-- Minimum ranks of recency (ascending) and frequency (descending) per stored user.
WITH s AS (
    SELECT user_id,
           CAST(COALESCE(date_diff('day', CAST(last_buy_time AS DATE), DATE '2017-12-03'), 999) AS INTEGER) AS R,
           CAST(COALESCE(buy_count, 0) AS BIGINT) AS F
    FROM stored_user_summary
),
r AS (SELECT *, rank() OVER (ORDER BY R) AS r_rank, rank() OVER (ORDER BY F DESC) AS f_rank FROM s)
SELECT user_id, R, F, CAST(r_rank AS BIGINT) AS r_rank, CAST(f_rank AS BIGINT) AS f_rank,
       CAST(r_rank AS DOUBLE) / max(r_rank) OVER () AS r_fraction,
       CAST(f_rank AS DOUBLE) / max(f_rank) OVER () AS f_fraction
FROM r
