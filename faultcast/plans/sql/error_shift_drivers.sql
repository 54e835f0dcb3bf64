WITH slices AS (
    SELECT date_trunc('week', day)::DATE AS week_start, model, site, count(*) AS days,
        avg(EXISTS (SELECT 1 FROM errors e
            WHERE e.device_id = w.device_id AND e.ts::DATE = w.day)::INTEGER) AS rate
    FROM whole_days w JOIN inventory USING (device_id) GROUP BY ALL
), now AS (
    SELECT *, days / sum(days) OVER (PARTITION BY week_start) AS weight FROM slices
), earlier AS (
    SELECT * REPLACE (week_start + 7 AS week_start) FROM now
), paired AS (
    SELECT coalesce(n.week_start, e.week_start) AS week_start, coalesce(n.model, e.model) AS model,
        coalesce(n.site, e.site) AS site, coalesce(n.rate, e.rate) AS rate,
        coalesce(e.rate, n.rate) AS previous_rate,
        coalesce(n.weight, 0) AS weight, coalesce(e.weight, 0) AS previous_weight
    FROM now n FULL JOIN earlier e ON n.week_start = e.week_start
        AND n.model IS NOT DISTINCT FROM e.model AND n.site IS NOT DISTINCT FROM e.site
)
SELECT week_start, model, site, rate, previous_rate,
    (rate - previous_rate) * (weight + previous_weight) / 2 AS rate_effect,
    (weight - previous_weight) * (rate + previous_rate) / 2 AS mix_effect
FROM paired
WHERE week_start IN (SELECT week_start FROM now INTERSECT SELECT week_start FROM earlier)
