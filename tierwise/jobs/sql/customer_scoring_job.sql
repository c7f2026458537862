-- The 56-column scored base.
-- uses: integrated_customer_base, scored_customers
SELECT base.*, score_adopcion, segmento_prioridad, monto_potencial_12m,
       monto_potencial_12m_conservador, usa_invesbot, usa_cdt_o_virtual, usa_fiducuenta
FROM integrated_customer_base AS base
JOIN scored_customers ON scored_customers.numero_id IS NOT DISTINCT FROM base.numero_id
