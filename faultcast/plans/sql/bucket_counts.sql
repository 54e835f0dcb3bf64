SELECT device_id, time_bucket(INTERVAL 6 HOUR, ts) AS bucket_start, count(*) AS n_events,
    count(*) FILTER (kind = 'error') AS n_error, count(*) FILTER (kind = 'kernel') AS n_kernel,
    count(*) FILTER (kind = 'throttle') AS n_throttle, count(*) FILTER (kind = 'reboot') AS n_reboot
FROM device_events GROUP BY ALL
