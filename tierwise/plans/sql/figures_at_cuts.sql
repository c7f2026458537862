-- The score's inputs per customer at each of 13 month ends, from the snapshots dated by then.
-- uses: snapshots, customer_capacity
WITH cuts AS (
    SELECT last_day(range::DATE) AS cut_day
    FROM range(DATE '2024-01-01', DATE '2025-02-01', INTERVAL 1 MONTH)
),
per_ledger AS (
    SELECT cut_day, numero_id, ledger,
           first(saldo ORDER BY fecha DESC, saldo DESC NULLS LAST) AS latest,
           count(DISTINCT left(fecha, 7)) AS months
    FROM snapshots JOIN cuts ON day <= cut_day
    WHERE is_investment
    GROUP BY ALL
)
SELECT cut_day, numero_id, ingreso_disponible_mensual, riqueza_neta, estimador_ingreso,
       ifnull(sum(latest ORDER BY ledger), 0) AS inversion_saldo_last,
       ifnull(sum(months), 0)::BIGINT AS inversion_meses,
       (count(ledger) > 0)::INT AS tiene_productos_inversion
FROM (SELECT *, unnest((SELECT list(cut_day) FROM cuts)) AS cut_day FROM customer_capacity)
LEFT JOIN per_ledger USING (cut_day, numero_id)
GROUP BY ALL
