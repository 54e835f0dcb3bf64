WITH gaps AS (
    SELECT device_id,
        (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY device_id ORDER BY ts)) / 1e6 AS gap
    FROM errors
)
SELECT device_id, count(gap) AS n_gaps, min(gap) AS min_gap_s, avg(gap) AS mean_gap_s,
    median(gap) AS median_gap_s, max(gap) AS max_gap_s
FROM gaps GROUP BY device_id
