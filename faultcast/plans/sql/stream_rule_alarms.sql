SELECT e.device_id, e.t, count(*) AS errors_3d, d.model, d.site,
    d.device_id IS NOT NULL AS in_inventory
FROM (SELECT device_id, ts::DATE + to_days(unnest([1, 2, 3])) AS t FROM on_time_errors) e
LEFT JOIN inventory d ON d.device_id = e.device_id
GROUP BY ALL HAVING count(*) >= 3
