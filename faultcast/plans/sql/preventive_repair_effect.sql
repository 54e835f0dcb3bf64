WITH samples AS (
    SELECT model, t, positive,
        EXISTS (SELECT 1 FROM repair_rows r WHERE r.device_id = g.device_id
            AND r.failure_id IS NULL AND r.ts >= g.t - INTERVAL 24 HOUR AND r.ts < g.t) AS treated,
        (SELECT count(*) FROM errors e WHERE e.device_id = g.device_id
            AND e.ts >= g.t - INTERVAL 96 HOUR AND e.ts < g.t - INTERVAL 24 HOUR) AS n
    FROM labelled_grid g
), banded AS (
    SELECT *, CASE WHEN n = 0 THEN 0 WHEN n < 3 THEN 1 WHEN n < 10 THEN 2 WHEN n < 100 THEN 3
        ELSE 4 END AS band
    FROM samples
), compared AS (
    SELECT model, positive, (SELECT avg(c.positive::INTEGER) FROM banded c WHERE NOT c.treated
        AND c.t = s.t AND c.band = s.band AND c.model IS NOT DISTINCT FROM s.model) AS control_rate
    FROM banded s WHERE treated
)
SELECT model, count(*) AS n_treated, count(control_rate) AS n_matched,
    count(control_rate) FILTER (positive) AS n_failed,
    coalesce(sum(control_rate), 0) AS expected_failed,
    n_failed / nullif(expected_failed, 0) AS risk_ratio
FROM compared GROUP BY model
