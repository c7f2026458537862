-- One row per customer and score component, with its weight and its place in the formula.
-- uses: scored_customers
SELECT numero_id, score_adopcion, segmento_prioridad, unnest(range(6)) AS place,
       unnest(['c_ingreso', 'c_riqueza', 'c_saldo', 'c_meses', 'c_estimador', 'c_producto'])
           AS component,
       unnest([c_ingreso, c_riqueza, c_saldo, c_meses, c_estimador, c_producto]) AS strength,
       unnest([0.28, 0.24, 0.18, 0.12, 0.10, 0.08])::DOUBLE AS weight
FROM scored_customers
