WITH flagged AS (
    SELECT positive, score >= 0.5 AS predictor_flag,
        (SELECT count(*) FROM errors e WHERE e.device_id = s.device_id
            AND e.ts >= s.t - INTERVAL 3 DAY AND e.ts < s.t) >= 3 AS rule_flag
    FROM labelled_scores s WHERE t = date_trunc('day', t)
)
SELECT rule_flag, predictor_flag, count(*) AS n_samples, count(*) FILTER (positive) AS n_positive,
    n_positive / n_samples AS failure_rate
FROM flagged GROUP BY rule_flag, predictor_flag
