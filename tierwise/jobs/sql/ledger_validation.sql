-- Rows, balance and date span per ledger and verdict.
-- uses: snapshots
WITH checked AS (
    SELECT *, CASE WHEN numero_id IS NULL THEN 'no_id' WHEN fecha IS NULL THEN 'no_date'
                   WHEN day IS NULL THEN 'bad_date' WHEN saldo IS NULL THEN 'no_balance'
                   ELSE 'accepted' END AS verdict
    FROM snapshots
)
SELECT ledger, verdict, count(*) AS row_count, ifnull(sum(saldo), 0) AS saldo_sum,
       min(day) FILTER (verdict = 'accepted') AS first_date,
       max(day) FILTER (verdict = 'accepted') AS last_date
FROM checked
GROUP BY ALL
