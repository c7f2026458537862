-- All seven sources on one row per customer, with 0 for every missing number.
-- uses: customer_dedup, customer_capacity, investment_position
-- uses: ledger_features, product_balance_sums
WITH by_ledger AS (
    FROM ledger_features PIVOT (
        max(n_reg) AS n_reg, max(n_meses) AS n_meses, max(saldo_sum) AS saldo_sum,
        max(saldo_avg) AS saldo_avg, max(saldo_max) AS saldo_max, max(saldo_last) AS saldo_last
        FOR ledger IN ('aho_cte' AS aho, 'bolsillos' AS bol, 'fiducuenta' AS fidu,
                       'inv_virtual_cdt' AS cdt, 'invesbot' AS inv)
    )
)
SELECT numero_id, COLUMNS('^(grupo|desc)_'),
       ifnull(COLUMNS('^(ingresos|total)_'), 0),
       estimador_ingreso,
       ifnull(COLUMNS('^aho_(n_|saldo_(sum|avg|max))'), 0),
       ifnull(COLUMNS('^aho_saldo_(ahorro|corriente|last)'), 0),
       ifnull(COLUMNS('^(bol_|fidu_|cdt_n_|cdt_saldo_(sum|avg|max))'), 0),
       ifnull(COLUMNS('^(cdt_only|inv_virtual|cdt_saldo_last|inv_n_|inv_saldo_)'), 0),
       ingreso_disponible_mensual, riqueza_neta, tiene_productos_inversion, tiene_productos_ahorro
FROM customer_dedup AS customer
JOIN (SELECT * RENAME (numero_id AS capacity_id) FROM customer_capacity)
    ON numero_id IS NOT DISTINCT FROM capacity_id
JOIN (SELECT * RENAME (numero_id AS position_id) FROM investment_position)
    ON numero_id IS NOT DISTINCT FROM position_id
LEFT JOIN product_balance_sums USING (numero_id)
LEFT JOIN by_ledger USING (numero_id)
