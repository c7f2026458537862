-- The score's average precision: the mean, over adopters, of the precision at their own score.
-- uses: scoped_scores
WITH precisions AS (
    SELECT *, avg(adopted) OVER (PARTITION BY scope, desc_segmento ORDER BY score_adopcion DESC)
                  AS precision_here
    FROM scoped_scores
)
SELECT scope, desc_segmento, count(*) AS customers, sum(adopted)::BIGINT AS positives,
       avg(precision_here) FILTER (adopted = 1) AS auc_pr
FROM precisions
GROUP BY scope, desc_segmento
