WITH counts AS (
    SELECT g.t, count(e.ts) AS hindsight, count(*) FILTER (e.received_at < g.t) AS live
    FROM grid g LEFT JOIN errors e
        ON e.device_id = g.device_id AND e.ts >= g.t - INTERVAL 3 DAY AND e.ts < g.t
    GROUP BY g.device_id, g.t
)
SELECT t, count(*) AS n_samples, count(*) FILTER (hindsight <> live) AS n_changed,
    sum(hindsight - live)::BIGINT AS n_missed_errors,
    count(*) FILTER (hindsight >= 3 AND live < 3) AS n_missed_flags
FROM counts GROUP BY t
