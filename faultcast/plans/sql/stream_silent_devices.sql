SELECT device_id, ts AS last_seen, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS resumed_at
FROM (SELECT DISTINCT device_id, ts FROM on_time_events)
QUALIFY coalesce(resumed_at, max(ts) OVER ()) > ts + INTERVAL 7 DAY
