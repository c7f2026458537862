-- Customers, score and amounts for every subset of the dashboard's four dimensions.
-- uses: scored_customers
SELECT ifnull(nullif(concat_ws(',',
           if(grouping(segmento_prioridad) = 0, 'segmento_prioridad', NULL),
           if(grouping(desc_segmento) = 0, 'desc_segmento', NULL),
           if(grouping(grupo_edad) = 0, 'grupo_edad', NULL),
           if(grouping(desc_genero) = 0, 'desc_genero', NULL)), ''), 'total') AS grouped_by,
       segmento_prioridad, desc_segmento, grupo_edad, desc_genero,
       count(*) AS customers, avg(score_adopcion) AS score_promedio,
       sum(monto_potencial_12m) AS monto_total,
       sum(monto_potencial_12m_conservador) AS monto_conservador_total
FROM scored_customers
GROUP BY CUBE (segmento_prioridad, desc_segmento, grupo_edad, desc_genero)
HAVING customers > 0
