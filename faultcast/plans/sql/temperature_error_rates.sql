WITH device_days AS (
    SELECT device_id, ts::DATE AS day, floor(max(value))::INTEGER // 10 * 10 AS temp_band
    FROM device_events WHERE kind = 'temp' AND value >= 0 AND value < 150 GROUP BY device_id, day
)
SELECT temp_band, count(*) AS n_device_days, count(n) AS n_affected,
    coalesce(sum(n), 0)::BIGINT AS n_errors, count(n) / count(*) AS affected_share
FROM device_days
LEFT JOIN (SELECT device_id, ts::DATE AS day, count(*) AS n FROM errors GROUP BY ALL)
    USING (device_id, day)
GROUP BY temp_band
