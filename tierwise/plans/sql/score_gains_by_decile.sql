-- The adopters found in each tenth of the ranking.
-- uses: observed_customers
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY score_adopcion DESC, numero_id NULLS LAST) - 1 AS place,
           count(*) OVER () AS everyone, nullif(sum(adopted) OVER (), 0) AS all_adopters
    FROM observed_customers
)
SELECT (10 * place // everyone + 1)::INT AS decile, count(*) AS customers,
       sum(adopted)::BIGINT AS adopters,
       min(score_adopcion) AS min_score, max(score_adopcion) AS max_score,
       sum(adopters) OVER (ORDER BY decile) / all_adopters AS cumulative_recall,
       avg(adopted) / (all_adopters / everyone) AS lift
FROM placed
GROUP BY decile, everyone, all_adopters
