-- Investment balance, history and months per customer, and the products held.
-- uses: customer_dedup, ledger_features
SELECT numero_id,
       ifnull(sum(saldo_last ORDER BY ledger) FILTER (invests), 0) AS inversion_saldo_last,
       ifnull(sum(saldo_sum ORDER BY ledger) FILTER (invests), 0) AS inversion_saldo_hist,
       ifnull(sum(n_meses) FILTER (invests), 0)::BIGINT AS inversion_meses,
       count(*) FILTER (ledger = 'fiducuenta')::INT AS usa_fiducuenta,
       count(*) FILTER (ledger = 'inv_virtual_cdt')::INT AS usa_cdt_o_virtual,
       count(*) FILTER (ledger = 'invesbot')::INT AS usa_invesbot,
       (count(*) FILTER (invests) > 0)::INT AS tiene_productos_inversion,
       (count(*) FILTER (NOT invests) > 0)::INT AS tiene_productos_ahorro
FROM customer_dedup
LEFT JOIN (SELECT *, ledger NOT IN ('aho_cte', 'bolsillos') AS invests FROM ledger_features)
    USING (numero_id)
GROUP BY numero_id
