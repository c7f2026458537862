-- Six percentiles of each figure that a rule compares customers by.
-- uses: scored_customers
WITH figures AS (
    UNPIVOT scored_customers
    ON ingreso_disponible_mensual, riqueza_neta, estimador_ingreso, inversion_saldo_last,
       inversion_saldo_hist, score_adopcion, monto_sin_tope
    INTO NAME figure VALUE amount
)
SELECT figure, unnest([70, 75, 80, 90, 95, 99]) AS pct,
       unnest(quantile_cont(amount, [0.70, 0.75, 0.80, 0.90, 0.95, 0.99])) AS threshold
FROM figures
GROUP BY figure
