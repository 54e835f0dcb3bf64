WITH matched AS (
    SELECT (epoch_us(f.ts) - epoch_us(min(s.t) FILTER (s.score >= 0.5))) / 3.6e9 AS warning
    FROM distinct_failures f JOIN labelled_scores s ON s.device_id = f.device_id
        AND f.ts >= s.t + INTERVAL 1 HOUR AND f.ts < s.t + INTERVAL 169 HOUR
    GROUP BY f.device_id, f.ts
)
SELECT count(*) AS n_alarms, count(*) FILTER (positive) AS n_true_alarms,
    (SELECT count(*) FROM matched) AS n_failures, (SELECT count(warning) FROM matched) AS n_caught,
    avg(positive::INTEGER) AS "precision",
    (SELECT count(warning) / nullif(count(*), 0) FROM matched) AS recall,
    (SELECT avg(warning) FROM matched) AS mean_warning_hours
FROM labelled_scores WHERE score >= 0.5
