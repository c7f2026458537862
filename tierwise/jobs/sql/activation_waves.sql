-- The launch order, the place within each wave and the conservative amount reached.
-- uses: scored_customers
SELECT numero_id, list_position(['Alta', 'Media', 'Baja'], segmento_prioridad) AS wave,
       row_number() OVER launch AS launch_rank,
       row_number() OVER (PARTITION BY wave ORDER BY score_adopcion DESC, numero_id) AS wave_rank,
       sum(monto_potencial_12m_conservador) OVER launch AS cumulative_conservative
FROM scored_customers
WHERE numero_id IS NOT NULL
WINDOW launch AS (ORDER BY score_adopcion DESC, numero_id)
