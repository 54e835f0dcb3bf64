SELECT e.event_id, e.device_id, e.ts, d.model, d.site, d.observed_from, d.observed_to,
    d.device_id IS NOT NULL AS in_inventory
FROM error_rows e LEFT JOIN inventory d ON d.device_id = e.device_id
