SELECT t, row_number() OVER (PARTITION BY t ORDER BY score DESC, device_id)::INTEGER AS risk_rank,
    device_id, score
FROM scores QUALIFY risk_rank <= 10
