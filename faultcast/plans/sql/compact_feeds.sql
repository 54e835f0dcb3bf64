WITH sizes (feed, n_rows, n_kept) AS (
    SELECT 'devices', count(*), count(DISTINCT r) FROM devices r
    UNION ALL SELECT 'memory_errors', count(*), count(DISTINCT r) FROM memory_errors r
    UNION ALL SELECT 'telemetry', count(*), count(DISTINCT r) FROM telemetry r
    UNION ALL SELECT 'controller_events', count(*), count(DISTINCT r) FROM controller_events r
    UNION ALL SELECT 'log_lines', count(*), count(DISTINCT r) FROM log_lines r
    UNION ALL SELECT 'export_lines', count(*), count(DISTINCT r) FROM export_lines r
    UNION ALL SELECT 'failures', count(*), count(DISTINCT r) FROM failures r
    UNION ALL SELECT 'risk_scores', count(*), count(DISTINCT r) FROM risk_scores r
    UNION ALL SELECT 'power_events', count(*), count(DISTINCT r) FROM power_events r
    UNION ALL SELECT 'failure_findings', count(*), count(DISTINCT r) FROM failure_findings r
    UNION ALL SELECT 'repairs', count(*), count(DISTINCT r) FROM repairs r
)
SELECT * FROM sizes WHERE n_rows > 0
