WITH seen AS (
    SELECT g.device_id, g.t, e.ts, e.kind, e.value, e.code, e.ts >= g.t - INTERVAL 3 DAY AS recent
    FROM grid g LEFT JOIN device_events e ON e.device_id = g.device_id AND e.ts < g.t
)
SELECT device_id, t,
    count(*) FILTER (recent AND kind = 'kernel') AS n_kernel,
    count(*) FILTER (recent AND kind = 'throttle') AS n_throttle,
    count(DISTINCT code) FILTER (recent) AS n_codes,
    avg(value) FILTER (recent AND kind = 'temp' AND isfinite(value)) AS temp_mean,
    max(value) FILTER (recent AND kind = 'temp' AND isfinite(value)) AS temp_max,
    (epoch_us(t) - epoch_us(max(ts) FILTER (kind = 'reboot'))) / 3.6e9 AS hours_since_reboot
FROM seen GROUP BY device_id, t
