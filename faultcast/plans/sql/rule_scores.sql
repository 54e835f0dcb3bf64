SELECT g.device_id, g.t, errors_1d, errors_3d, errors_7d, max(e.value) AS temp_max,
    (if(errors_1d >= 1, 1, 0) + if(errors_3d >= 3, 1, 0) + if(errors_7d >= 10, 1, 0)
        + if(temp_max >= 70, 1, 0)) / 4 AS score
FROM grid_errors g LEFT JOIN device_events e
    ON e.device_id = g.device_id AND e.ts >= g.t - INTERVAL 3 DAY AND e.ts < g.t
        AND e.kind = 'temp' AND isfinite(e.value)
GROUP BY g.device_id, g.t, errors_1d, errors_3d, errors_7d
