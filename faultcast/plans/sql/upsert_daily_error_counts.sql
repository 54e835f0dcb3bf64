SELECT device_id, ts::DATE AS day, count(*) AS n_errors, min(ts) AS first_ts, max(ts) AS last_ts,
    max(received_at) AS last_received_at
FROM errors GROUP BY ALL
