WITH RECURSIVE kept AS (
    SELECT device_id, min(t) AS t FROM on_time_alarms GROUP BY device_id
    UNION ALL
    SELECT k.device_id, min(a.t)
    FROM kept k JOIN on_time_alarms a ON a.device_id = k.device_id AND a.t >= k.t + INTERVAL 3 DAY
    GROUP BY k.device_id
), marked AS (
    SELECT device_id, ts,
        ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 6 HOUR AS opens
    FROM on_time_errors
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY ts) AS burst FROM marked
)
SELECT device_id, count(bucket) AS n_buckets, count(size) AS n_bursts,
    coalesce(max(size), 0) AS largest_burst, count(t) AS n_alarms
FROM (
    SELECT DISTINCT device_id, time_bucket(INTERVAL 6 HOUR, ts) AS bucket FROM on_time_events
    UNION ALL BY NAME SELECT device_id, count(*) AS size FROM numbered GROUP BY device_id, burst
    UNION ALL BY NAME SELECT * FROM kept)
GROUP BY device_id
