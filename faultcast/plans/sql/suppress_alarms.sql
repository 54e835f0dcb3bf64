WITH RECURSIVE kept AS (
    SELECT device_id, min(t) AS t FROM scores WHERE score >= 0.5 GROUP BY device_id
    UNION ALL
    SELECT k.device_id, min(s.t) FROM kept k JOIN scores s
        ON s.device_id = k.device_id AND s.score >= 0.5 AND s.t >= k.t + INTERVAL 3 DAY
    GROUP BY k.device_id
)
SELECT device_id, t, score FROM kept JOIN scores USING (device_id, t)
