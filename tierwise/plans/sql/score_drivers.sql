-- The up to three components that add most to each score.
-- uses: score_components
SELECT numero_id,
       row_number() OVER (PARTITION BY numero_id ORDER BY strength * weight DESC, place)::INT
           AS driver_rank,
       component, strength * weight AS contribution, contribution / score_adopcion AS share_of_score
FROM score_components
WHERE strength > 0
QUALIFY driver_rank <= 3
