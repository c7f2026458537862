-- The priority tier and the two score cuts.
-- uses: scored_customers
SELECT numero_id, score_adopcion, segmento_prioridad, cut_alta, cut_media FROM scored_customers
