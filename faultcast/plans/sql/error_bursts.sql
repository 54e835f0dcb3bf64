WITH marked AS (
    SELECT device_id, ts,
        ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 6 HOUR AS opens
    FROM errors
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY ts) AS burst FROM marked
)
SELECT device_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_errors
FROM numbered GROUP BY device_id, burst
