WITH faults AS (
    SELECT DISTINCT * FROM events WHERE event_type = 'error' AND NOT isnan(value)
), outcomes AS (
    SELECT c_mktsegment AS model,
        (SELECT count(*) FROM faults WHERE user_id = c_custkey AND value < 150
            AND ts >= t - INTERVAL 3 DAY AND ts < t) >= 3 AS flagged,
        EXISTS (SELECT 1 FROM faults WHERE user_id = c_custkey AND value >= 150
            AND ts >= t + INTERVAL 1 HOUR AND ts < t + INTERVAL 169 HOUR) AS positive
    FROM (
        SELECT *, unnest(generate_series(
            TIMESTAMP '2024-01-04', TIMESTAMP '2024-01-23', INTERVAL 1 DAY)) AS t
        FROM customer WHERE c_custkey <= (SELECT max(user_id) FROM events))
)
SELECT model,
    count(*) FILTER (flagged AND positive) AS tp,
    count(*) FILTER (flagged AND NOT positive) AS fp,
    count(*) FILTER (NOT flagged AND positive) AS fn,
    count(*) FILTER (NOT flagged AND NOT positive) AS tn,
    tp / nullif(tp + fp, 0) AS "precision",
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM outcomes GROUP BY model
