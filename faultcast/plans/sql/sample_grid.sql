SELECT device_id, t FROM grid
