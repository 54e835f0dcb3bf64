WITH recoveries AS (
    SELECT device_id, ts FROM repair_rows
    UNION SELECT device_id, ts FROM device_events WHERE kind = 'reboot'
), down_times AS (
    SELECT d.device_id, d.site, f.ts AS began, least(d.observed_to,
        (SELECT min(r.ts) FROM recoveries r WHERE r.device_id = f.device_id AND r.ts > f.ts)) AS ended
    FROM distinct_failures f JOIN inventory d
        ON d.device_id = f.device_id AND f.ts >= d.observed_from AND f.ts < d.observed_to
), outages AS (
    SELECT * FROM down_times t WHERE NOT EXISTS (SELECT 1 FROM down_times earlier
        WHERE earlier.device_id = t.device_id AND earlier.began < t.began AND t.began < earlier.ended)
), device_weeks AS (
    SELECT DISTINCT device_id, site, date_trunc('week', t)::TIMESTAMP AS monday,
        monday + INTERVAL 7 DAY AS next_monday,
        epoch_us(least(observed_to, next_monday)) - epoch_us(greatest(observed_from, monday)) AS span
    FROM midnights
), weeks AS (
    SELECT site, monday, next_monday, sum(span) / 3.6e9 AS device_hours
    FROM device_weeks WHERE span > 0 GROUP BY ALL
), clipped AS (
    SELECT w.*, o.began, o.ended,
        epoch_us(least(o.ended, next_monday)) - epoch_us(greatest(o.began, monday)) AS span,
        (SELECT count(*) FROM outages other WHERE other.site IS NOT DISTINCT FROM w.site
            AND other.began <= greatest(o.began, monday)
            AND greatest(o.began, monday) < other.ended) AS down_at_once
    FROM weeks w LEFT JOIN outages o
        ON o.site IS NOT DISTINCT FROM w.site AND o.began < next_monday AND o.ended > monday
)
SELECT site, monday::DATE AS week_start, device_hours,
    coalesce(sum(span) FILTER (began IS NOT NULL), 0) / 3.6e9 AS down_hours,
    1 - down_hours / device_hours AS availability, count(*) FILTER (began >= monday) AS n_outages,
    avg(epoch_us(ended) - epoch_us(began)) FILTER (began >= monday) / 3.6e9 AS mean_outage_hours,
    max(down_at_once) AS peak_down
FROM clipped GROUP BY site, monday, device_hours
