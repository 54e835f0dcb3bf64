WITH RECURSIVE states AS (
    SELECT d.device_id, d.day,
        CASE WHEN (d.device_id, d.day) IN (SELECT (device_id, ts::DATE) FROM tickets) THEN 'failed'
            WHEN count(e.ts) = 0 THEN 'quiet' WHEN count(e.ts) < 10 THEN 'low' ELSE 'high'
        END AS state
    FROM whole_days d LEFT JOIN errors e ON e.device_id = d.device_id AND e.ts::DATE = d.day
    GROUP BY d.device_id, d.day
), chain AS (
    SELECT a.state, b.state AS target, sum(count(*)) OVER (PARTITION BY a.state)::BIGINT AS n_moves,
        count(*) / n_moves AS chance
    FROM states a JOIN states b ON b.device_id = a.device_id AND b.day = a.day + 1
    WHERE a.state <> 'failed' GROUP BY a.state, b.state
), spread AS (
    SELECT DISTINCT state, n_moves, 0 AS horizon_days, state AS place, 1::DOUBLE AS mass FROM chain
    UNION ALL
    SELECT s.state, s.n_moves, s.horizon_days + 1, coalesce(c.target, s.place),
        sum(s.mass * coalesce(c.chance, 1))
    FROM spread s LEFT JOIN chain c ON c.state = s.place WHERE s.horizon_days < 30 GROUP BY ALL
)
SELECT state, horizon_days, n_moves, coalesce(sum(mass) FILTER (place = 'failed'), 0) AS p_failure
FROM spread WHERE horizon_days > 0 GROUP BY ALL
