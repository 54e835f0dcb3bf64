WITH failure_days AS (
    SELECT day, count(*) AS d, (SELECT count(*) FROM lifetimes o WHERE o.day >= l.day) AS n
    FROM lifetimes l WHERE failed GROUP BY day
), terms AS (
    SELECT model, d, n, count(*) / n AS p
    FROM failure_days f JOIN lifetimes l ON l.day >= f.day GROUP BY model, f.day, d, n
), models AS (
    SELECT model, count(*) AS n_devices, count(*) FILTER (failed) AS n_failed
    FROM lifetimes GROUP BY model
)
SELECT m.model, n_devices, n_failed, coalesce(sum(d * p), 0) AS expected,
    coalesce(sum(d * p * (1 - p) * (n - d) / nullif(n - 1, 0)), 0) AS variance,
    pow(n_failed - expected, 2) / nullif(variance, 0) AS chi_square
FROM models m LEFT JOIN terms t ON t.model IS NOT DISTINCT FROM m.model
GROUP BY m.model, n_devices, n_failed
