-- Confusion counts, precision, recall and F1 of the score at 0.5 and for its top decile.
-- uses: observed_customers
WITH cuts AS (
    SELECT unnest(['half', 'top10']) AS cut_name, score_adopcion, adopted,
           unnest([0.5, quantile_cont(score_adopcion, 0.90) OVER ()]) AS threshold
    FROM observed_customers
)
SELECT cut_name, threshold,
       count(*) FILTER (score_adopcion >= threshold AND adopted = 1) AS tp,
       count(*) FILTER (score_adopcion >= threshold AND adopted = 0) AS fp,
       count(*) FILTER (score_adopcion < threshold AND adopted = 1) AS fn,
       count(*) FILTER (score_adopcion < threshold AND adopted = 0) AS tn,
       tp / greatest(tp + fp, 1) AS cut_precision,
       tp / greatest(tp + fn, 1) AS cut_recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM cuts
GROUP BY cut_name, threshold
