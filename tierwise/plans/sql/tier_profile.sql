-- Each tier's share of customers, median capacity and investment history.
-- uses: scored_customers
SELECT segmento_prioridad, count(*) AS customers,
       count(*) / (SELECT count(*) FROM scored_customers) AS customer_share,
       median(ingreso_disponible_mensual) AS median_ingreso_disponible,
       median(riqueza_neta) AS median_riqueza_neta,
       avg(tiene_productos_inversion) AS share_investment,
       avg(usa_invesbot) AS share_invesbot,
       avg(inversion_meses) AS mean_investment_months
FROM scored_customers
GROUP BY segmento_prioridad
