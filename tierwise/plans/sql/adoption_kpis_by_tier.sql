-- Adoption per tier, and the amount captured against the amount estimated.
-- uses: observed_customers
SELECT segmento_prioridad, count(*) AS customers, sum(adopted)::BIGINT AS adopters,
       avg(adopted) AS adoption_rate, sum(monto_potencial_12m) AS estimated,
       sum(monto_potencial_12m_conservador) AS estimated_conservative, sum(captured) AS captured,
       sum(captured) / nullif(estimated_conservative, 0) AS capture_ratio
FROM observed_customers
GROUP BY segmento_prioridad
