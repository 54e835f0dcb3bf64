WITH binned AS (
    SELECT model,
        CASE WHEN t >= TIMESTAMP '2024-01-15' THEN date_trunc('week', t)::DATE END AS week_start,
        CASE WHEN errors_3d = 0 THEN 0 WHEN errors_3d < 3 THEN 1 WHEN errors_3d < 10 THEN 2
            WHEN errors_3d < 100 THEN 3 ELSE 4 END AS bin
    FROM grid JOIN grid_errors USING (device_id, t)
), shares AS (
    SELECT w.model, w.week_start,
        count(*) FILTER (s.week_start IS NULL) AS n_baseline,
        count(*) FILTER (s.week_start = w.week_start) AS n_week,
        (count(*) FILTER (s.week_start = w.week_start AND s.bin = w.bin) + 1) / (n_week + 5) AS p,
        (count(*) FILTER (s.week_start IS NULL AND s.bin = w.bin) + 1) / (n_baseline + 5) AS q
    FROM (SELECT DISTINCT model, week_start, unnest(range(5)) AS bin FROM binned) w
    JOIN binned s ON s.model IS NOT DISTINCT FROM w.model
    WHERE w.week_start IS NOT NULL
    GROUP BY w.model, w.week_start, w.bin
)
SELECT model, week_start, n_baseline, n_week, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL
