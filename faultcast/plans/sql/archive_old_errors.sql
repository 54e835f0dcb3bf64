WITH dated AS (
    SELECT DISTINCT *, ts::DATE AS day FROM error_rows WHERE ts IS NOT NULL
), tiered AS (
    SELECT *, if(day < (max(received_at) OVER ())::DATE - 30, 'archive', 'raw') AS tier FROM dated
)
SELECT day, tier,
    if(tier = 'raw', count(*), count(DISTINCT (device_id, dimm, bank, row_id, col_id))) AS n_stored,
    count(*) AS n_errors, count(DISTINCT device_id) AS n_devices,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM tiered GROUP BY day, tier
