-- Show how much of each month's revenue arrived after the month seemed complete.
WITH timed AS (
    SELECT last_day(ts) AS month_end, batch_no,
        CASE WHEN isfinite(amount) THEN round(amount::DOUBLE * 100)::BIGINT ELSE 0 END AS cents,
        coalesce(max(last_day(ts)) OVER earlier_batches > last_day(ts), false) AS late
    FROM shop_transactions
    WHERE ts IS NOT NULL
    WINDOW earlier_batches AS (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT month_end,
    count(*) FILTER (NOT late) AS on_time_rows, sum(IF(late, 0, cents))::BIGINT AS on_time_cents,
    count(*) FILTER (late) AS late_rows, sum(IF(late, cents, 0))::BIGINT AS late_cents,
    max(batch_no) AS last_batch_no
FROM timed
GROUP BY month_end
