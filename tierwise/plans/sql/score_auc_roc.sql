-- The score's ROC area by the rank-sum formula, with mid-ranks for equal scores.
-- uses: scoped_scores
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM scoped_scores
    WINDOW rising AS (PARTITION BY scope, desc_segmento ORDER BY score_adopcion)
)
SELECT scope, desc_segmento, sum(adopted)::BIGINT AS positives, count(*) - positives AS negatives,
       (sum(mid_rank * adopted) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc_roc
FROM ranked
GROUP BY scope, desc_segmento
