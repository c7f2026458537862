-- Each commercial segment's customers by tier, ranked by the share of Alta.
-- uses: scored_customers
WITH segments AS (
    SELECT desc_segmento, count(*) AS customers,
           count(*) FILTER (segmento_prioridad = 'Alta') AS alta,
           count(*) FILTER (segmento_prioridad = 'Media') AS media,
           count(*) FILTER (segmento_prioridad = 'Baja') AS baja,
           alta / customers AS share_alta
    FROM scored_customers
    GROUP BY desc_segmento
)
SELECT *, share_alta / (SELECT sum(alta) / sum(customers) FROM segments) AS lift,
       rank() OVER (ORDER BY share_alta DESC)::INT AS share_rank
FROM segments
