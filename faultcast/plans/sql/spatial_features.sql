WITH cells AS (
    SELECT g.device_id, g.t, dimm, bank, row_id, col_id, count(e.ts) AS n
    FROM grid g LEFT JOIN addressed_errors e
        ON e.device_id = g.device_id AND e.ts >= g.t - INTERVAL 7 DAY AND e.ts < g.t
    GROUP BY ALL
)
SELECT device_id, t, count(DISTINCT dimm) AS n_dimms,
    count(DISTINCT (dimm, bank)) FILTER (n > 0) AS n_banks,
    count(DISTINCT (dimm, bank, row_id)) FILTER (n > 0) AS n_rows,
    count(DISTINCT (dimm, bank, col_id)) FILTER (n > 0) AS n_cols,
    count(*) FILTER (n > 0) AS n_cells, max(n) AS max_cell_errors
FROM cells GROUP BY device_id, t
