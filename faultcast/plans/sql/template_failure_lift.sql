WITH marked AS (
    SELECT template, device_id, EXISTS (
        SELECT 1 FROM tickets f WHERE f.device_id = l.device_id
            AND f.ts >= l.ts + INTERVAL 1 HOUR AND f.ts < l.ts + INTERVAL 169 HOUR) AS precursor
    FROM console_lines l WHERE parsed
)
SELECT template, count(*) AS n_lines, count(DISTINCT device_id) AS n_devices,
    count(*) FILTER (precursor) AS n_precursors,
    avg(precursor::INTEGER) / (SELECT nullif(avg(precursor::INTEGER), 0) FROM marked) AS lift
FROM marked GROUP BY template
