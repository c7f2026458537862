-- Each customer's balances by the words in the product's name.
-- uses: snapshots
WITH named AS (
    SELECT *,
           translate(producto, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name,
           ledger = 'aho_cte' AS in_aho
    FROM snapshots
    WHERE numero_id IS NOT NULL AND ledger IN ('aho_cte', 'inv_virtual_cdt')
),
sums AS (
    SELECT numero_id,
           sum(saldo) FILTER (in_aho AND contains(name, 'AHORRO')) AS aho_saldo_ahorro_sum,
           sum(saldo) FILTER (in_aho AND contains(name, 'CORRIENTE')) AS aho_saldo_corriente_sum,
           sum(saldo) FILTER (NOT in_aho AND contains(name, 'CDT')) AS cdt_only_saldo_sum,
           sum(saldo) FILTER (NOT in_aho AND contains(name, 'VIRTUAL')) AS inv_virtual_saldo_sum
    FROM named
    GROUP BY ALL
)
SELECT numero_id, coalesce(COLUMNS(* EXCLUDE numero_id), 0) FROM sums
