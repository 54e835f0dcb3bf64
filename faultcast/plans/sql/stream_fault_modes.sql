SELECT device_id, dimm, bank,
    CASE WHEN count(*) = 1 THEN 'single' WHEN count(DISTINCT (row_id, col_id)) = 1 THEN 'cell'
        WHEN count(DISTINCT row_id) = 1 THEN 'row' WHEN count(DISTINCT col_id) = 1 THEN 'column'
        ELSE 'bank' END AS mode,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM addressed_errors GROUP BY device_id, dimm, bank
