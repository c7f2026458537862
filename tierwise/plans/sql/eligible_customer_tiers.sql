-- Score, tier and amount among the eligible customers, and the reason for the others.
-- uses: screened_customers, scored_populations
SELECT numero_id, screened_customers.exclusion, score_adopcion, segmento_prioridad,
       monto_potencial_12m
FROM screened_customers
LEFT JOIN (SELECT * FROM scored_populations WHERE population = 'eligible') USING (numero_id)
