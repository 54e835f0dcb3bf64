-- The views that the other queries in this folder start from. Times become plain UTC timestamps.
WITH inventory AS (
    SELECT device_id, model, site,
        make_timestamp(epoch_us(observed_from)) AS observed_from,
        make_timestamp(epoch_us(observed_to)) AS observed_to
    FROM devices
), error_rows AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(received_at)) AS received_at)
    FROM memory_errors
), telemetry_rows AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(received_at)) AS received_at)
    FROM telemetry
), controller_rows AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(received_at)) AS received_at)
    FROM controller_events
), tickets AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(received_at)) AS received_at)
    FROM failures WHERE device_id IS NOT NULL AND ts IS NOT NULL
), repair_rows AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM repairs WHERE device_id IS NOT NULL AND ts IS NOT NULL
), scores AS (
    SELECT DISTINCT * REPLACE (
        make_timestamp(epoch_us(t)) AS t, make_timestamp(epoch_us(received_at)) AS received_at)
    FROM risk_scores WHERE isfinite(score)
), errors AS (
    SELECT DISTINCT * FROM error_rows WHERE device_id IS NOT NULL AND ts IS NOT NULL
), addressed_errors AS (
    SELECT * FROM errors
    WHERE dimm IS NOT NULL AND bank IS NOT NULL AND row_id IS NOT NULL AND col_id IS NOT NULL
), on_time_errors AS (
    SELECT * FROM errors WHERE received_at BETWEEN ts AND ts + INTERVAL 6 HOUR
), device_events AS (
    SELECT DISTINCT * FROM telemetry_rows WHERE device_id IS NOT NULL AND ts IS NOT NULL
), on_time_events AS (
    SELECT * FROM device_events WHERE received_at BETWEEN ts AND ts + INTERVAL 6 HOUR
), on_time_alarms AS (
    SELECT * FROM scores WHERE score >= 0.5 AND received_at BETWEEN t AND t + INTERVAL 48 HOUR
), distinct_failures AS (
    SELECT device_id, ts, min(failure_id) AS failure_id FROM tickets GROUP BY ALL
), midnights AS (
    SELECT *, unnest(generate_series(
        observed_from::DATE::TIMESTAMP, observed_to, INTERVAL 1 DAY)) AS t
    FROM inventory
), grid AS (
    SELECT * FROM midnights WHERE t >= observed_from + INTERVAL 3 DAY AND t < observed_to
), whole_days AS (
    SELECT device_id, t::DATE AS day FROM midnights
    WHERE t >= observed_from AND t + INTERVAL 1 DAY <= observed_to
), grid_errors AS (
    SELECT g.device_id, g.t,
        count(*) FILTER (e.ts >= g.t - INTERVAL 1 DAY) AS errors_1d,
        count(*) FILTER (e.ts >= g.t - INTERVAL 3 DAY) AS errors_3d,
        count(*) FILTER (e.ts >= g.t - INTERVAL 7 DAY) AS errors_7d,
        count(*) FILTER (e.ts >= g.t - INTERVAL 14 DAY) AS errors_14d,
        max(e.ts) AS last_ts
    FROM grid g LEFT JOIN errors e ON e.device_id = g.device_id AND e.ts < g.t
    GROUP BY g.device_id, g.t
), labelled_grid AS (
    SELECT *, EXISTS (
        SELECT 1 FROM tickets f WHERE f.device_id = g.device_id
            AND f.ts >= g.t + INTERVAL 1 HOUR AND f.ts < g.t + INTERVAL 169 HOUR) AS positive
    FROM grid g WHERE t + INTERVAL 169 HOUR <= observed_to
), labelled_scores AS (
    SELECT s.device_id, s.t, s.score, d.model, EXISTS (
        SELECT 1 FROM tickets f WHERE f.device_id = s.device_id
            AND f.ts >= s.t + INTERVAL 1 HOUR AND f.ts < s.t + INTERVAL 169 HOUR) AS positive
    FROM scores s JOIN inventory d ON d.device_id = s.device_id
    WHERE s.t + INTERVAL 169 HOUR <= d.observed_to
), lifetimes AS (
    SELECT d.device_id, d.model, min(f.ts) IS NOT NULL AS failed,
        ((epoch_us(coalesce(min(f.ts), d.observed_to)) - epoch_us(d.observed_from))
            // 86400000000)::INTEGER AS day
    FROM inventory d LEFT JOIN tickets f
        ON f.device_id = d.device_id AND f.ts >= d.observed_from AND f.ts < d.observed_to
    WHERE d.observed_from < d.observed_to
    GROUP BY d.device_id, d.model, d.observed_from, d.observed_to
), line_parts AS (
    SELECT event_id, line, make_timestamp(epoch_us(received_at)) AS received_at,
        regexp_extract(line,
            '^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}) dev-(\d+) ([a-z]+) '
                || 'value=(-?\d+\.\d\d) (\{[^\r\n]*\})$',
            ['ts', 'device', 'kind', 'value', 'payload']) AS piece,
        try_cast(piece['ts'] AS TIMESTAMP) IS NOT NULL
            AND try_cast(piece['device'] AS BIGINT) IS NOT NULL AS parsed
    FROM (SELECT DISTINCT * FROM log_lines)
), console_lines AS (
    SELECT event_id, line, received_at, parsed,
        CASE WHEN parsed THEN try_cast(piece.device AS BIGINT) END AS device_id,
        CASE WHEN parsed THEN try_cast(piece.ts AS TIMESTAMP) END AS ts,
        CASE WHEN parsed THEN piece.kind END AS kind,
        CASE WHEN parsed THEN try_cast(piece.value AS DOUBLE) END AS value,
        CASE WHEN parsed AND json_valid(piece.payload) THEN piece.payload END AS payload,
        regexp_replace(regexp_replace(regexp_replace(line,
            '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?', '<TS>', 'g'),
            '0x[0-9a-fA-F]+', '<HEX>', 'g'),
            '\d+(\.\d+)?', '<NUM>', 'g') AS template
    FROM line_parts
), export_texts AS (
    -- The six fields of each line as text, or null if the line does not have the format's shape.
    SELECT fmt, line, CASE WHEN regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^,"]*),){6}')
        THEN [nullif(replace(regexp_replace(field, '^"(.*)"$', '\1'), '""', '"'), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)]
        END AS fields
    FROM export_lines WHERE fmt = 'csv'
    UNION ALL
    SELECT fmt, line, CASE WHEN json_type(doc) = 'OBJECT'
            AND NOT list_contains(
                json_type(doc, ['$.event_id', '$.device_id', '$.value', '$.code']), 'VARCHAR')
            AND coalesce(json_type(doc, '$.kind'), 'NULL') IN ('NULL', 'VARCHAR')
        THEN json_extract_string(
            doc, ['$.event_id', '$.device_id', '$.ts', '$.kind', '$.value', '$.code'])
        END
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM export_lines)
    WHERE fmt = 'json'
), export_checks AS (
    SELECT fmt, line, CASE WHEN
            (fields[1] IS NULL OR fields[1] ~ '^-?\d+$' AND try_cast(fields[1] AS BIGINT) NOTNULL)
        AND (fields[2] IS NULL OR fields[2] ~ '^-?\d+$' AND try_cast(fields[2] AS BIGINT) NOTNULL)
        AND (fields[3] IS NULL
            OR strftime(try_cast(fields[3] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f') = fields[3])
        AND (fields[5] IS NULL
            OR fields[5] ~ '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Inf(inity)?)|NaN')
        AND (fields[6] IS NULL OR fields[6] ~ '^-?\d+$' AND try_cast(fields[6] AS INTEGER) NOTNULL)
        THEN fields END AS valid
    FROM export_texts WHERE regexp_matches(line, '\S') AND NOT regexp_matches(line, '[\r\n]')
), export_records AS (
    SELECT fmt, valid[1]::BIGINT AS event_id, valid[2]::BIGINT AS device_id,
        valid[3]::TIMESTAMP AS ts, valid[4] AS kind, valid[5]::DOUBLE AS value,
        valid[6]::INTEGER AS code, CASE WHEN valid IS NULL THEN line END AS _corrupt_record
    FROM export_checks
)
