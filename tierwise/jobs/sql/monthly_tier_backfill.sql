-- The tier summary of each of the 13 monthly cuts.
-- uses: scored_populations
SELECT cut_day, segmento_prioridad, count(numero_id) AS clientes,
       avg(score_adopcion) AS score_promedio, sum(monto_potencial_12m) AS monto_total
FROM scored_populations
WHERE population = 'cut'
GROUP BY ALL
