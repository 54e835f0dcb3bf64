SELECT device_id, t, positive::INTEGER AS label
FROM grid LEFT JOIN labelled_grid USING (device_id, t)
