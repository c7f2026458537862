-- Disposable monthly income, net wealth and estimated income per customer.
-- uses: customer_dedup
SELECT numero_id,
       greatest(ifnull(ingresos_mensuales, 0) - ifnull(total_egresos_mensuales, 0), 0)
           AS ingreso_disponible_mensual,
       greatest(ifnull(total_activos, 0) - ifnull(total_pasivos, 0), 0) AS riqueza_neta,
       (SELECT ifnull(max(estimador_ingreso), 0) FROM estimador_ing
        WHERE estimador_ing.numero_id = customer_dedup.numero_id) AS estimador_ingreso
FROM customer_dedup
