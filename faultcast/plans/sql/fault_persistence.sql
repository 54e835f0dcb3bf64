WITH cells AS (
    SELECT device_id, count(*) AS n, CASE WHEN n = 1 THEN 'one_off'
        WHEN max(ts) >= min(ts) + INTERVAL 1 DAY THEN 'lasting' ELSE 'brief' END AS persistence
    FROM addressed_errors GROUP BY device_id, dimm, bank, row_id, col_id
)
SELECT model, persistence, count(DISTINCT device_id) AS n_devices, count(*) AS n_cells,
    sum(n)::BIGINT AS n_errors, sum(n) / sum(sum(n)) OVER (PARTITION BY model) AS error_share
FROM cells LEFT JOIN inventory USING (device_id) GROUP BY model, persistence
