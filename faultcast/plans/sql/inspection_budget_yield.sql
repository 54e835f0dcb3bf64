WITH ranked AS (
    SELECT t, positive, count(*) OVER (PARTITION BY t) AS n,
        row_number() OVER (PARTITION BY t ORDER BY score DESC, device_id) AS place
    FROM labelled_scores WHERE t = date_trunc('day', t)
), budgeted AS (
    SELECT *, (n * budget_pct + 99) // 100 AS n_picked
    FROM (SELECT *, unnest([1, 5, 10]) AS budget_pct FROM ranked)
)
SELECT t, budget_pct, n_picked, count(*) FILTER (positive AND place <= n_picked) AS n_hits,
    count(*) FILTER (positive) AS n_positive, n_hits / n_picked AS "precision",
    n_hits / nullif(n_positive, 0) AS recall
FROM budgeted GROUP BY t, budget_pct, n_picked
