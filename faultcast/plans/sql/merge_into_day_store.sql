WITH paired AS (
    SELECT stored_ts, offered_ts, least(stored_ts, offered_ts) AS ts
    FROM (SELECT event_id, min(ts) AS stored_ts FROM telemetry_rows GROUP BY ALL)
    FULL JOIN (SELECT event_id, min(ts) AS offered_ts FROM controller_rows GROUP BY ALL)
        USING (event_id)
)
SELECT ts::DATE AS day, count(*) AS n_events,
    count(*) FILTER (stored_ts IS NULL) AS n_inserted,
    count(*) FILTER (offered_ts < stored_ts) AS n_replaced,
    count(*) FILTER (ts::DATE <> stored_ts::DATE) AS n_moved
FROM paired WHERE ts IS NOT NULL GROUP BY ALL
