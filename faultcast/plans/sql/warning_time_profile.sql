WITH matched AS (
    SELECT (epoch_us(f.ts) - epoch_us(min(s.t) FILTER (s.score >= 0.5))) / 3.6e9 AS warning, f.ts
    FROM distinct_failures f JOIN labelled_scores s ON s.device_id = f.device_id
        AND f.ts >= s.t + INTERVAL 1 HOUR AND f.ts < s.t + INTERVAL 169 HOUR
    GROUP BY f.device_id, f.ts
)
SELECT notice_hours, count(ts) AS n_failures, count(*) FILTER (warning >= notice_hours) AS n_warned,
    n_warned / nullif(n_failures, 0) AS recall
FROM (SELECT unnest([1, 6, 24, 48, 96]) AS notice_hours) LEFT JOIN matched ON true
GROUP BY notice_hours
