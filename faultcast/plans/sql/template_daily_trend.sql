WITH daily AS (
    SELECT template, received_at::DATE AS day, count(*) AS n_lines
    FROM console_lines WHERE line IS NOT NULL GROUP BY ALL
)
SELECT d.template, d.day, d.n_lines,
    coalesce(sum(p.n_lines) FILTER (p.day >= d.day - 7), 0)::BIGINT AS n_prior_week,
    count(p.day) = 0 AS is_new,
    d.n_lines >= 5 AND 7 * d.n_lines > 3 * n_prior_week AS is_spike
FROM daily d LEFT JOIN daily p ON p.template = d.template AND p.day < d.day
GROUP BY d.template, d.day, d.n_lines
