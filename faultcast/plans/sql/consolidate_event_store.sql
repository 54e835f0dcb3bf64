WITH united AS (
    SELECT 'agent' AS source, event_id, device_id, ts FROM telemetry_rows
    UNION ALL SELECT 'console', event_id, device_id, ts FROM console_lines
    UNION ALL SELECT 'controller', event_id, device_id, ts FROM controller_rows
), kept AS (
    SELECT * FROM united WHERE device_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts, source, device_id) = 1
)
SELECT ts::DATE AS day, source, count(*) AS n_events, count(DISTINCT device_id) AS n_devices,
    count(*) FILTER (device_id NOT IN (SELECT device_id FROM inventory)) AS n_unlisted
FROM kept GROUP BY ALL
