SELECT f.device_id, f.ts, f.failure_id,
    count(*) FILTER (e.ts >= f.ts - INTERVAL 1 HOUR) AS errors_1h,
    count(*) FILTER (e.ts >= f.ts - INTERVAL 1 DAY) AS errors_1d,
    count(e.ts) AS errors_7d, min(e.ts) AS first_error_ts, max(e.ts) AS last_error_ts,
    (SELECT o.dimm FROM errors o
        WHERE o.device_id = f.device_id AND o.ts >= f.ts - INTERVAL 7 DAY AND o.ts < f.ts
            AND o.dimm IS NOT NULL
        GROUP BY o.dimm ORDER BY count(*) DESC, o.dimm LIMIT 1) AS suspect_dimm
FROM distinct_failures f LEFT JOIN errors e
    ON e.device_id = f.device_id AND e.ts >= f.ts - INTERVAL 7 DAY AND e.ts < f.ts
GROUP BY f.device_id, f.ts, f.failure_id
