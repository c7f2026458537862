-- Records, active months and balances per ledger and customer.
-- uses: snapshots
SELECT ledger, numero_id,
       count(*) AS n_reg,
       count(DISTINCT left(fecha, 7)) AS n_meses,
       coalesce(sum(saldo), 0) AS saldo_sum,
       coalesce(avg(saldo), 0) AS saldo_avg,
       coalesce(max(saldo), 0) AS saldo_max,
       coalesce(first(saldo ORDER BY fecha DESC NULLS LAST, saldo DESC NULLS LAST), 0) AS saldo_last
FROM snapshots
WHERE numero_id IS NOT NULL
GROUP BY ALL
