WITH units AS (
    SELECT 'device' AS unit, count(*) AS n FROM addressed_errors GROUP BY device_id
    UNION ALL SELECT 'module', count(*) FROM addressed_errors GROUP BY device_id, dimm
    UNION ALL
    SELECT 'cell', count(*) FROM addressed_errors GROUP BY device_id, dimm, bank, row_id, col_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY unit ORDER BY n DESC) AS place,
        count(*) OVER (PARTITION BY unit) AS total
    FROM units
)
SELECT unit, top_pct, count(*) AS n_units, sum(n)::BIGINT AS n_errors,
    sum(n) / (SELECT count(*) FROM addressed_errors) AS error_share
FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS top_pct FROM ranked)
WHERE place <= (total * top_pct + 99) // 100
GROUP BY unit, top_pct
