WITH endings AS (
    SELECT model, day,
        (SELECT count(*) FROM lifetimes o
            WHERE o.model IS NOT DISTINCT FROM l.model AND o.day >= l.day) AS n_at_risk,
        count(*) FILTER (failed) AS n_failed, count(*) FILTER (NOT failed) AS n_censored
    FROM lifetimes l GROUP BY model, day
)
SELECT *, product(1 - n_failed / n_at_risk) OVER (PARTITION BY model ORDER BY day) AS survival
FROM endings
