WITH states AS (
    SELECT device_id, dimm, bank, event_id, ts, count(*) OVER so_far AS n_errors,
        CASE WHEN n_errors = 1 THEN 'single'
            WHEN count(DISTINCT (row_id, col_id)) OVER so_far = 1 THEN 'cell'
            WHEN count(DISTINCT row_id) OVER so_far = 1 THEN 'row'
            WHEN count(DISTINCT col_id) OVER so_far = 1 THEN 'column' ELSE 'bank' END AS mode
    FROM addressed_errors
    WINDOW so_far AS (PARTITION BY device_id, dimm, bank ORDER BY ts, event_id)
)
SELECT device_id, dimm, bank, mode,
    lag(mode) OVER (PARTITION BY device_id, dimm, bank ORDER BY n_errors) AS previous_mode,
    event_id, ts, n_errors
FROM states QUALIFY mode IS DISTINCT FROM previous_mode
