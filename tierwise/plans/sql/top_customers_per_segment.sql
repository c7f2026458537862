-- The 100 best-scoring customers of each commercial segment.
-- uses: scored_customers
SELECT desc_segmento,
       row_number() OVER (PARTITION BY desc_segmento
                          ORDER BY score_adopcion DESC, monto_potencial_12m DESC, numero_id)::INT
           AS list_rank,
       numero_id, score_adopcion, segmento_prioridad, monto_potencial_12m
FROM scored_customers
WHERE numero_id IS NOT NULL
QUALIFY list_rank <= 100
