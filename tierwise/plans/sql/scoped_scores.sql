-- Every customer twice: among all customers, and in their commercial segment.
-- uses: observed_customers
SELECT 'segment' AS scope, desc_segmento, score_adopcion, adopted FROM observed_customers
UNION ALL SELECT 'all', NULL, score_adopcion, adopted FROM observed_customers
