WITH rerun AS (
    SELECT * FROM errors WHERE ts >= TIMESTAMP '2024-02-01' AND ts < TIMESTAMP '2024-03-01'
), store AS (
    SELECT * FROM rerun
    UNION ALL
    SELECT * FROM error_rows WHERE ts IS NOT NULL AND ts::DATE NOT IN (SELECT ts::DATE FROM rerun)
)
SELECT ts::DATE AS day, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
    count(DISTINCT device_id) AS n_devices, min(ts) AS first_ts, max(ts) AS last_ts
FROM store GROUP BY ALL
