SELECT a.device_id, a.t, f.failure_id, a.score,
    (epoch_us(f.ts) - epoch_us(a.t)) / 3.6e9 AS warning_hours
FROM on_time_alarms a
LEFT JOIN (SELECT * FROM tickets WHERE received_at BETWEEN ts AND ts + INTERVAL 10 DAY) f
    ON f.device_id = a.device_id
        AND f.ts >= a.t + INTERVAL 1 HOUR AND f.ts < a.t + INTERVAL 169 HOUR
