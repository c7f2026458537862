-- The latest snapshot per ledger and customer, and the rows that share its date text.
-- uses: snapshots
WITH newest AS (
    SELECT * FROM snapshots
    WHERE numero_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY ledger, numero_id ORDER BY fecha DESC NULLS LAST) = 1
)
SELECT ledger, numero_id, fecha, max(saldo) AS saldo, count(*) AS rows_on_date
FROM newest
GROUP BY ALL
