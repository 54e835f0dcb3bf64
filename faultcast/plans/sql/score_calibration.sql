SELECT greatest(0, least(9, floor(10 * score)))::INTEGER AS band, count(*) AS n_samples,
    count(*) FILTER (positive) AS n_positive, avg(score) AS mean_score,
    avg(positive::INTEGER) AS failure_rate, avg(pow(score - positive::INTEGER, 2)) AS brier
FROM labelled_scores GROUP BY band
