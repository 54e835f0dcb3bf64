WITH dipped AS (
    SELECT DISTINCT device_id, site, date_trunc('minute', make_timestamp(epoch_us(ts))) AS minute
    FROM power_events JOIN inventory USING (device_id) WHERE ts IS NOT NULL
), crowds AS (
    SELECT *, count(site) OVER (PARTITION BY site, minute) AS together FROM dipped
), own AS (
    SELECT * FROM crowds c
    WHERE together < 3 OR 10 * together < (SELECT count(*) FROM inventory d WHERE d.site = c.site)
), counted AS (
    SELECT positive, (SELECT count(*) FROM own o WHERE o.device_id = g.device_id
        AND o.minute >= g.t - INTERVAL 7 DAY AND o.minute < g.t) AS dips
    FROM labelled_grid g
)
SELECT CASE WHEN dips >= 5 THEN 5 WHEN dips >= 2 THEN 2 ELSE dips END::INTEGER AS min_dips,
    count(*) AS n_samples, count(*) FILTER (positive) AS n_positive,
    n_positive / n_samples AS failure_rate
FROM counted GROUP BY min_dips
