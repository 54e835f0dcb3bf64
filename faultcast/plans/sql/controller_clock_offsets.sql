WITH pairs AS (
    SELECT e.device_id, epoch_us(min(c.ts)) - epoch_us(e.ts) AS offset_us
    FROM device_events e JOIN controller_rows c ON c.event_id = e.event_id AND c.ts IS NOT NULL
    GROUP BY e.event_id, e.device_id, e.ts
)
SELECT device_id, count(*) AS n_pairs, min(offset_us) AS min_offset_us,
    median(offset_us) AS median_offset_us, max(offset_us) AS max_offset_us,
    abs(median(offset_us)) > 60000000 AS skewed
FROM pairs GROUP BY device_id
