SELECT device_id, t, model, errors_1d, errors_3d, errors_7d,
    CASE WHEN errors_7d > 0 THEN (epoch_us(t) - epoch_us(last_ts)) / 1e6 END AS last_error_age_s,
    positive::INTEGER AS label, if(t >= TIMESTAMP '2024-02-08', 'test', 'train') AS split
FROM labelled_grid JOIN grid_errors USING (device_id, t)
WHERE t >= TIMESTAMP '2024-02-08' OR t + INTERVAL 169 HOUR <= TIMESTAMP '2024-02-08'
