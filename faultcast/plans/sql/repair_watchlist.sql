WITH modules AS (
    SELECT g.t, g.site, g.device_id, e.dimm, g.model, count(*) AS n_errors,
        count(DISTINCT (bank, row_id, col_id)) AS n_cells
    FROM grid g JOIN addressed_errors e ON e.device_id = g.device_id
        AND e.ts >= g.t - INTERVAL 3 DAY AND e.ts < g.t AND e.received_at < g.t
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT t, site, row_number() OVER (PARTITION BY t, site
        ORDER BY n_cells DESC, n_errors DESC, device_id, dimm)::INTEGER AS list_rank,
    device_id, dimm, model, n_errors, n_cells
FROM modules QUALIFY list_rank <= 10
