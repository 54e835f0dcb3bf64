SELECT g.device_id, g.t, e.event_id AS last_event_id, e.ts AS last_ts, e.dimm AS last_dimm,
    (epoch_us(g.t) - epoch_us(e.ts)) / 1e6 AS age_s
FROM grid g LEFT JOIN errors e
    ON e.device_id = g.device_id AND e.ts >= g.t - INTERVAL 1 DAY AND e.ts < g.t
QUALIFY row_number() OVER (PARTITION BY g.device_id, g.t ORDER BY e.ts DESC, e.event_id DESC) = 1
