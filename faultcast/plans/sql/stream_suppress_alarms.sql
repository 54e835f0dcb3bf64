WITH RECURSIVE kept AS (
    SELECT device_id, min(t) AS t FROM on_time_alarms GROUP BY device_id
    UNION ALL
    SELECT k.device_id, min(a.t)
    FROM kept k JOIN on_time_alarms a ON a.device_id = k.device_id AND a.t >= k.t + INTERVAL 3 DAY
    GROUP BY k.device_id
)
SELECT device_id, t, score FROM kept JOIN on_time_alarms USING (device_id, t)
