-- The proxy label and the two profiles behind it.
-- uses: customer_figures
SELECT numero_id,
       (tiene_productos_inversion = 1 AND ingreso_disponible_mensual > 0 AND (
            inversion_meses >= 6
            OR inversion_saldo_last >= quantile_cont(inversion_saldo_last, 0.70) OVER ()
            OR inversion_saldo_hist >= quantile_cont(inversion_saldo_hist, 0.75) OVER ()
       ))::INT AS inversionista,
       (tiene_productos_inversion = 0 AND tiene_productos_ahorro = 1
        AND ingreso_disponible_mensual >= quantile_cont(ingreso_disponible_mensual, 0.80) OVER ()
        AND riqueza_neta >= quantile_cont(riqueza_neta, 0.80) OVER ())::INT AS prospecto,
       inversionista + prospecto AS target_proxy
FROM customer_figures
