SELECT device_id, dimm, bank, count(*) AS n_errors, count(DISTINCT row_id) AS n_rows,
    count(DISTINCT col_id) AS n_cols, count(DISTINCT (row_id, col_id)) AS n_cells,
    CASE WHEN n_errors = 1 THEN 'single' WHEN n_cells = 1 THEN 'cell' WHEN n_rows = 1 THEN 'row'
        WHEN n_cols = 1 THEN 'column' ELSE 'bank' END AS mode
FROM addressed_errors WHERE ts < TIMESTAMP '2024-01-31' GROUP BY device_id, dimm, bank
