WITH ordered AS (
    SELECT device_id, kind, row_number() OVER in_time AS place,
        ts > lag(ts) OVER in_time + INTERVAL 30 MINUTE AS opens
    FROM device_events WHERE kind IS NOT NULL
    WINDOW in_time AS (PARTITION BY device_id ORDER BY ts, event_id)
), steps AS (
    SELECT kind, place,
        [device_id, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY place)] AS episode
    FROM ordered
), singles AS (
    SELECT episode, kind AS first_kind, min(place) AS reached FROM steps GROUP BY ALL
), pairs AS (
    SELECT episode, first_kind, kind AS second_kind, min(place) AS reached
    FROM singles JOIN steps USING (episode) WHERE place > singles.reached GROUP BY ALL
), held AS (
    SELECT episode, first_kind, second_kind, NULL AS third_kind FROM pairs
    UNION
    SELECT episode, first_kind, second_kind, kind
    FROM pairs JOIN steps USING (episode) WHERE place > reached
)
SELECT first_kind, second_kind, third_kind, count(*) AS n_episodes,
    count(*) / (SELECT count(DISTINCT episode) FROM steps) AS support
FROM held GROUP BY first_kind, second_kind, third_kind
HAVING 1000 * count(*) >= (SELECT count(DISTINCT episode) FROM steps)
