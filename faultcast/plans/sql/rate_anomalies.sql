WITH history AS (
    SELECT device_id, t, errors_1d, count(*) OVER past AS n, sum(errors_1d) OVER past AS total,
        7 * sum(errors_1d * errors_1d) OVER past - total * total AS scatter
    FROM grid_errors
    WINDOW past AS (PARTITION BY device_id ORDER BY t ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT device_id, t, errors_1d,
    CASE WHEN n = 7 THEN total / 7 END AS history_mean,
    CASE WHEN n = 7 THEN sqrt(scatter / 42) END AS history_sd,
    CASE WHEN history_sd > 0 THEN errors_1d >= history_mean + 3 * history_sd - 1e-10 END
        AS is_anomaly
FROM history
