WITH medians AS (
    SELECT device_id, model, count(*) AS n_readings, quantile_disc(value, 0.5) AS median_temp
    FROM (SELECT DISTINCT * FROM telemetry_rows) JOIN inventory USING (device_id)
    WHERE kind = 'temp' AND isfinite(value)
    GROUP BY ALL HAVING count(*) >= 3
), centred AS (
    SELECT *, quantile_disc(median_temp, 0.5) OVER (PARTITION BY model) AS peer_median FROM medians
)
SELECT *, quantile_disc(abs(median_temp - peer_median), 0.5) OVER (PARTITION BY model) AS peer_mad,
    (median_temp - peer_median) / nullif(peer_mad, 0) AS deviation, abs(deviation) > 5 AS is_outlier
FROM centred
