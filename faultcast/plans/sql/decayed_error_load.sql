WITH ages AS (
    SELECT g.device_id, g.t, (epoch_us(g.t) - epoch_us(e.ts)) / 8.64e10 AS age
    FROM grid g LEFT JOIN errors e ON e.device_id = g.device_id AND e.ts < g.t
)
SELECT device_id, t, coalesce(sum(pow(0.5, age)), 0) AS load_1d,
    coalesce(sum(pow(0.5, age / 7)), 0) AS load_7d
FROM ages GROUP BY device_id, t
