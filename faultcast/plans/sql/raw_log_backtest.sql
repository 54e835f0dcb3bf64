WITH outcomes AS (
    SELECT g.positive, ((count(*) FILTER (l.ts >= g.t - INTERVAL 1 DAY) >= 1)::INTEGER
        + (count(*) FILTER (l.ts >= g.t - INTERVAL 3 DAY) >= 3)::INTEGER) / 2 AS score
    FROM labelled_grid g LEFT JOIN console_lines l
        ON l.device_id = g.device_id AND l.kind = 'error' AND l.ts < g.t
    GROUP BY g.device_id, g.t, g.positive
)
SELECT threshold,
    count(*) FILTER (score >= threshold AND positive) AS tp,
    count(*) FILTER (score >= threshold AND NOT positive) AS fp,
    count(*) FILTER (score < threshold AND positive) AS fn,
    count(*) FILTER (score < threshold AND NOT positive) AS tn,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT unnest([0.5, 1.0])::DOUBLE AS threshold) LEFT JOIN outcomes ON true
GROUP BY threshold
