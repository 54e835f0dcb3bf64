SELECT model, threshold,
    count(*) FILTER (score >= threshold AND positive) AS tp,
    count(*) FILTER (score >= threshold AND NOT positive) AS fp,
    count(*) FILTER (score < threshold AND positive) AS fn,
    count(*) FILTER (score < threshold AND NOT positive) AS tn,
    tp / nullif(tp + fp, 0) AS "precision",
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT *, unnest([0.1, 0.3, 0.5, 0.7, 0.9])::DOUBLE AS threshold FROM labelled_scores)
GROUP BY model, threshold
