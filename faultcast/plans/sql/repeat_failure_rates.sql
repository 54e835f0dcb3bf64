WITH gaps AS (
    SELECT model, ts + INTERVAL 7 DAY <= observed_to AS watched,
        (lead(epoch_us(ts)) OVER (PARTITION BY device_id ORDER BY ts) - epoch_us(ts)) / 3.6e9 AS gap
    FROM distinct_failures JOIN inventory USING (device_id)
    WHERE ts >= observed_from AND ts < observed_to
)
SELECT model, count(*) AS n_failures, count(*) FILTER (watched) AS n_watched,
    count(*) FILTER (watched AND gap < 168) AS n_repeated,
    n_repeated / nullif(n_watched, 0) AS repeat_rate, avg(gap) AS mean_gap_hours
FROM gaps GROUP BY model
