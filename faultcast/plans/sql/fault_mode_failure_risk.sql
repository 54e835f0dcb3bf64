WITH banks AS (
    SELECT g.device_id, g.t, g.positive,
        CASE WHEN count(e.ts) = 0 THEN 1 WHEN count(*) = 1 THEN 2
            WHEN count(DISTINCT (row_id, col_id)) = 1 THEN 3 WHEN count(DISTINCT row_id) = 1 THEN 5
            WHEN count(DISTINCT col_id) = 1 THEN 4 ELSE 6 END AS severity
    FROM labelled_grid g LEFT JOIN addressed_errors e
        ON e.device_id = g.device_id AND e.ts >= g.t - INTERVAL 7 DAY AND e.ts < g.t
    GROUP BY g.device_id, g.t, g.positive, e.dimm, e.bank
), worst AS (
    SELECT positive, ['none', 'single', 'cell', 'column', 'row', 'bank'][max(severity)] AS mode
    FROM banks GROUP BY device_id, t, positive
)
SELECT mode, count(*) AS n_samples, count(*) FILTER (positive) AS n_positive,
    n_positive / n_samples AS failure_rate,
    failure_rate / (SELECT nullif(avg(positive::INTEGER), 0) FROM worst WHERE mode = 'none')
        AS relative_risk
FROM worst GROUP BY mode
