-- Customers, mean score and amounts of each priority tier.
-- uses: scored_customers
SELECT segmento_prioridad, count(numero_id) AS clientes, avg(score_adopcion) AS score_promedio,
       sum(monto_potencial_12m) AS monto_total,
       sum(monto_potencial_12m_conservador) AS monto_conservador_total
FROM scored_customers
GROUP BY ALL
