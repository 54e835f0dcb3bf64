SELECT event_id, device_id, ts, kind, value,
    CASE WHEN json_type(payload, '$.k') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(payload ->> '$.k' AS INTEGER) END AS code,
    parsed
FROM console_lines
