WITH united AS (
    SELECT 'memory_errors' AS feed, event_id, device_id, ts, received_at FROM error_rows
    UNION ALL SELECT 'telemetry', event_id, device_id, ts, received_at FROM telemetry_rows
    UNION ALL SELECT 'controller_events', event_id, device_id, ts, received_at FROM controller_rows
)
SELECT feed, received_at::DATE AS day, count(*) AS n_rows,
    count(*) - count(DISTINCT event_id) AS n_repeats,
    count(*) FILTER (u.device_id IS NULL) AS n_no_device,
    count(*) FILTER (ts IS NULL) AS n_no_ts,
    count(*) FILTER (u.device_id IS NOT NULL AND d.device_id IS NULL) AS n_unlisted,
    count(*) FILTER (received_at > ts + INTERVAL 6 HOUR) AS n_late,
    count(*) FILTER (ts > received_at) AS n_future,
    count(*) FILTER (ts < observed_from OR ts >= observed_to) AS n_unobserved
FROM united u LEFT JOIN inventory d ON d.device_id = u.device_id
GROUP BY ALL
