SELECT model,
    count(*) FILTER (errors_3d >= 3 AND positive) AS tp,
    count(*) FILTER (errors_3d >= 3 AND NOT positive) AS fp,
    count(*) FILTER (errors_3d < 3 AND positive) AS fn,
    count(*) FILTER (errors_3d < 3 AND NOT positive) AS tn,
    tp / nullif(tp + fp, 0) AS "precision",
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM labelled_grid JOIN grid_errors USING (device_id, t)
GROUP BY model
