SELECT event_id, source, device_id, ts, kind, value, code, sensor, received_at
FROM (
    SELECT *, 'agent' AS source FROM telemetry_rows
    UNION ALL BY NAME SELECT *, 'controller' AS source FROM controller_rows)
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY ts, source, received_at, device_id, kind, code, sensor) = 1
