SELECT device_id, kind, event_id, ts, value, code
FROM device_events WHERE kind IS NOT NULL AND ts <= received_at
QUALIFY row_number() OVER (PARTITION BY device_id, kind ORDER BY ts DESC, event_id DESC) = 1
