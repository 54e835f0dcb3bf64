WITH ranked AS (
    SELECT model, date_trunc('week', t)::DATE AS week_start, positive,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(positive::INTEGER) OVER falling AS share_above
    FROM labelled_scores
    WINDOW rising AS (PARTITION BY model, date_trunc('week', t) ORDER BY score),
        falling AS (PARTITION BY model, date_trunc('week', t) ORDER BY score DESC)
)
SELECT model, week_start, count(*) FILTER (positive) AS n_positive,
    count(*) FILTER (NOT positive) AS n_negative,
    (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS roc_auc,
    avg(share_above) FILTER (positive) AS average_precision
FROM ranked GROUP BY model, week_start
