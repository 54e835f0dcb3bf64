SELECT * EXCLUDE (fmt) FROM export_records WHERE fmt = 'csv'
