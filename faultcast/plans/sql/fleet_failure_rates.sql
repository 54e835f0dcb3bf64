WITH per_device AS (
    SELECT model, site, (epoch_us(observed_to) - epoch_us(observed_from)) / 3.1536e13 AS exposure,
        (SELECT count(*) FROM distinct_failures f WHERE f.device_id = d.device_id
            AND f.ts >= d.observed_from AND f.ts < d.observed_to) AS n
    FROM inventory d WHERE observed_from < observed_to
)
SELECT grouping(model, site)::INTEGER AS "grouping_id", model, site, count(*) AS n_devices,
    count(*) FILTER (n > 0) AS n_failed_devices, coalesce(sum(n), 0)::BIGINT AS n_failures,
    coalesce(sum(exposure), 0) AS device_years, sum(n) / sum(exposure) AS failures_per_year
FROM per_device GROUP BY ROLLUP (model, site)
