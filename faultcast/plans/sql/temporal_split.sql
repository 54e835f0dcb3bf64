SELECT device_id, t, CASE WHEN t + INTERVAL 169 HOUR <= TIMESTAMP '2024-02-08' THEN 'train'
    WHEN t >= TIMESTAMP '2024-02-08' THEN 'test' ELSE 'purged' END AS split
FROM grid
