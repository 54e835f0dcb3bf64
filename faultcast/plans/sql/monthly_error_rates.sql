WITH spans AS (
    SELECT DISTINCT device_id, model, date_trunc('month', t)::DATE AS month_start,
        greatest(observed_from, month_start::TIMESTAMP) AS since,
        least(observed_to, month_start + INTERVAL 1 MONTH) AS until
    FROM midnights
), counted AS (
    SELECT *, (SELECT count(*) FROM errors e
        WHERE e.device_id = s.device_id AND e.ts >= s.since AND e.ts < s.until) AS n
    FROM spans s WHERE since < until
)
SELECT model, month_start, count(*) AS n_devices,
    sum(epoch_us(until) - epoch_us(since)) / 8.64e10 AS device_days, sum(n)::BIGINT AS n_errors,
    count(*) FILTER (n > 0) AS n_affected, n_errors / device_days AS errors_per_day,
    median(n) FILTER (n > 0) AS median_errors
FROM counted GROUP BY model, month_start
