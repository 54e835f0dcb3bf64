WITH RECURSIVE policies AS (
    SELECT threshold, unnest([1, 3, 7]) AS cooldown_days
    FROM (SELECT unnest([0.3, 0.5, 0.7])::DOUBLE AS threshold)
), kept AS (
    SELECT threshold, cooldown_days, device_id, min(t) AS t
    FROM policies JOIN labelled_scores ON score >= threshold GROUP BY ALL
    UNION ALL
    SELECT threshold, cooldown_days, k.device_id, min(s.t)
    FROM kept k JOIN labelled_scores s ON s.device_id = k.device_id
        AND s.score >= threshold AND s.t >= k.t + to_days(cooldown_days)
    GROUP BY ALL
), matches AS (
    SELECT s.device_id, s.t, f.failure_id
    FROM labelled_scores s JOIN distinct_failures f ON f.device_id = s.device_id
        AND f.ts >= s.t + INTERVAL 1 HOUR AND f.ts < s.t + INTERVAL 169 HOUR
)
SELECT threshold, cooldown_days,
    count(DISTINCT (device_id, t)) FILTER (t IS NOT NULL) AS n_alarms,
    count(DISTINCT (device_id, t)) FILTER (failure_id IS NOT NULL) AS n_true_alarms,
    count(DISTINCT failure_id) AS n_caught,
    n_true_alarms / nullif(n_alarms, 0) AS "precision",
    n_caught / (SELECT nullif(count(DISTINCT failure_id), 0) FROM matches) AS recall
FROM policies LEFT JOIN kept USING (threshold, cooldown_days) LEFT JOIN matches USING (device_id, t)
GROUP BY threshold, cooldown_days
