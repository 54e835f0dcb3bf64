SELECT f.device_id, f.ts, f.failure_id,
    count(*) FILTER (e.ts < f.ts) AS errors_before, count(*) FILTER (e.ts >= f.ts) AS errors_after,
    CASE WHEN f.ts + INTERVAL 7 DAY <= d.observed_to THEN
        CASE WHEN errors_before = 0 THEN 'unrelated'
            WHEN 10 * errors_after <= errors_before THEN 'cured' ELSE 'persisting' END
    END AS outcome
FROM distinct_failures f
LEFT JOIN inventory d ON d.device_id = f.device_id
LEFT JOIN errors e ON e.device_id = f.device_id
    AND e.ts >= f.ts - INTERVAL 7 DAY AND e.ts < f.ts + INTERVAL 7 DAY
GROUP BY f.device_id, f.ts, f.failure_id, d.observed_to
