WITH retirements AS (
    SELECT device_id, row_number() OVER in_time AS after_errors,
        count(*) OVER (PARTITION BY device_id, dimm, bank, row_id) - count(*) OVER in_time AS later
    FROM addressed_errors
    WINDOW in_time AS (PARTITION BY device_id, dimm, bank, row_id ORDER BY ts)
), per_device AS (
    SELECT after_errors, count(*) AS retired, sum(later) AS avoided
    FROM retirements GROUP BY after_errors, device_id
)
SELECT p.after_errors, coalesce(sum(retired), 0)::BIGINT AS n_retired, count(retired) AS n_devices,
    coalesce(max(retired), 0) AS max_per_device, coalesce(sum(avoided), 0)::BIGINT AS n_avoided,
    n_avoided / (SELECT nullif(count(*), 0) FROM addressed_errors) AS avoided_share
FROM (SELECT unnest([1, 2, 5, 10]) AS after_errors) p
LEFT JOIN per_device d ON d.after_errors = p.after_errors
GROUP BY p.after_errors
