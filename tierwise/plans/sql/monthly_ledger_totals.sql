-- Holders, entries, exits and closing balance per ledger and month.
-- uses: snapshots
WITH holdings AS (
    SELECT ledger, numero_id, date_trunc('month', day)::DATE AS cut_month, 1 AS holds,
           first(saldo ORDER BY day DESC, saldo DESC NULLS LAST) AS closing
    FROM snapshots
    WHERE numero_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
),
month_before AS (
    SELECT ledger, numero_id, (cut_month + INTERVAL 1 MONTH)::DATE AS cut_month, 1 AS held
    FROM holdings
)
SELECT ledger, cut_month, count(holds) AS holders,
       count(*) FILTER (held IS NULL) AS entered, count(*) FILTER (holds IS NULL) AS exited,
       ifnull(sum(closing), 0) AS closing_balance
FROM holdings FULL JOIN month_before USING (ledger, numero_id, cut_month)
GROUP BY ALL
HAVING holders > 0
