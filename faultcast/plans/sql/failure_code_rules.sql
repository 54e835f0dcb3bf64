WITH items AS (
    SELECT *, EXISTS (
        SELECT 1 FROM tickets f WHERE f.device_id = b.device_id
            AND f.ts >= b.t + INTERVAL 1 HOUR AND f.ts < b.t + INTERVAL 169 HOUR) AS positive
    FROM (
        SELECT DISTINCT device_id, ts::DATE + INTERVAL 1 DAY AS t, code
        FROM device_events JOIN inventory USING (device_id)
        WHERE code IS NOT NULL AND t + INTERVAL 169 HOUR <= observed_to) b
), baskets AS (
    SELECT DISTINCT device_id, t, positive FROM items
), held AS (
    SELECT code::VARCHAR AS codes, positive FROM items
    UNION ALL
    SELECT concat_ws(',', a.code, b.code), a.positive
    FROM items a JOIN items b USING (device_id, t) WHERE a.code < b.code
    UNION ALL
    SELECT concat_ws(',', a.code, b.code, c.code), a.positive
    FROM items a JOIN items b USING (device_id, t) JOIN items c USING (device_id, t)
    WHERE a.code < b.code AND b.code < c.code
)
SELECT codes, count(*) AS n_baskets, count(*) FILTER (positive) AS n_positive,
    n_positive / n_baskets AS confidence,
    confidence / (SELECT nullif(avg(positive::INTEGER), 0) FROM baskets) AS lift
FROM held GROUP BY codes HAVING count(*) >= 5 AND 1000 * count(*) >= (SELECT count(*) FROM baskets)
