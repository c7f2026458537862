-- The five ledgers in one list. day is the row's date if fecha opens with a real one.
WITH stacked AS (
    SELECT 'aho_cte' AS ledger, * FROM aho_cte
    UNION ALL BY NAME SELECT 'bolsillos' AS ledger, * FROM bolsillos
    UNION ALL BY NAME SELECT 'fiducuenta' AS ledger, * FROM fiducuenta
    UNION ALL BY NAME SELECT 'inv_virtual_cdt' AS ledger, * FROM inv_virtual_cdt
    UNION ALL BY NAME SELECT 'invesbot' AS ledger, * FROM invesbot
)
SELECT *,
       ledger IN ('fiducuenta', 'inv_virtual_cdt', 'invesbot') AS is_investment,
       CASE WHEN regexp_matches(fecha, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fecha >= '0001'
            THEN try_cast(left(fecha, 10) AS DATE) END AS day
FROM stacked
