SELECT device_id, t, positive::INTEGER AS label, if(positive, 1, 10)::DOUBLE AS weight
FROM labelled_grid
WHERE t + INTERVAL 169 HOUR <= TIMESTAMP '2024-02-08' AND (positive
    OR ('0x' || left(md5('42|' || device_id || '|' || epoch_us(t)), 8))::BIGINT < 429496730)
