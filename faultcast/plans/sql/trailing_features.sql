SELECT device_id, t, errors_1d, errors_3d, errors_7d, errors_14d FROM grid_errors
