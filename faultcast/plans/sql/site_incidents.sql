WITH reports AS (
    SELECT DISTINCT site, kind, date_trunc('hour', ts) AS start, device_id
    FROM device_events JOIN inventory USING (device_id) WHERE site IS NOT NULL AND kind IS NOT NULL
), hits AS (
    SELECT site, kind, start,
        start - to_hours(row_number() OVER (PARTITION BY site, kind ORDER BY start)) AS run
    FROM reports r GROUP BY site, kind, start
    HAVING count(*) >= 3 AND 10 * count(*) >= (SELECT count(*) FROM inventory WHERE site = r.site)
), incidents AS (
    SELECT site, kind, min(start) AS start_ts, max(start) + INTERVAL 1 HOUR AS end_ts
    FROM hits GROUP BY site, kind, run
)
SELECT *,
    (SELECT count(DISTINCT device_id) FROM reports r WHERE r.site = i.site AND r.kind = i.kind
        AND r.start >= i.start_ts AND r.start < i.end_ts) AS n_devices,
    (SELECT count(DISTINCT device_id) FROM tickets f JOIN inventory d USING (device_id)
        WHERE d.site = i.site AND f.ts >= i.start_ts AND f.ts < i.end_ts) AS n_failed_devices
FROM incidents i
