WITH curve AS (
    SELECT DISTINCT score AS threshold,
        count(*) FILTER (positive) OVER (ORDER BY score DESC) AS tp,
        count(*) FILTER (NOT positive) OVER (ORDER BY score DESC) AS fp,
        count(*) FILTER (positive) OVER () - tp AS fn
    FROM labelled_scores
)
SELECT *, tp / (tp + fp) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    2 * tp / (2 * tp + fp + fn) AS f1,
    row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM curve
