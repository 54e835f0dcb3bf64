WITH swaps AS (
    SELECT device_id, dimm, ts FROM repair_rows WHERE action = 'replace_module' AND dimm IS NOT NULL
), starts AS (
    SELECT * FROM swaps
    UNION SELECT device_id, dimm, NULL FROM swaps
    UNION SELECT device_id, dimm, NULL FROM errors WHERE dimm IS NOT NULL
), periods AS (
    SELECT device_id, dimm, (row_number() OVER slot)::INTEGER AS generation,
        ts AS valid_from, lead(ts) OVER slot AS valid_to
    FROM starts WINDOW slot AS (PARTITION BY device_id, dimm ORDER BY ts NULLS FIRST)
)
SELECT p.*, count(e.ts) AS n_errors, min(e.ts) AS first_error_ts, max(e.ts) AS last_error_ts
FROM periods p LEFT JOIN errors e ON e.device_id = p.device_id AND e.dimm = p.dimm
    AND e.ts >= coalesce(p.valid_from, '-infinity') AND e.ts < coalesce(p.valid_to, 'infinity')
GROUP BY ALL
