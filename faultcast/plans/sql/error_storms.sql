WITH rated AS (
    SELECT device_id, ts, count(*) OVER (PARTITION BY device_id ORDER BY epoch_us(ts)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS rate
    FROM errors
)
SELECT device_id, ts::DATE AS day, max(rate) AS peak_errors,
    first(ts ORDER BY rate DESC, ts) AS peak_start, count(*) AS n_errors
FROM rated GROUP BY device_id, day HAVING max(rate) >= 10
