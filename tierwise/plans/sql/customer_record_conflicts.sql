-- Customers with several master records, where these differ, and whether merging blends them.
-- uses: customer_dedup
WITH repeated AS (
    SELECT numero_id, count(*) AS record_count, count(DISTINCT clientes) AS distinct_records,
           concat_ws(',', *COLUMNS('^conflict_')) AS conflicting_columns
    FROM clientes
    JOIN (SELECT numero_id,
                 if(count(DISTINCT COLUMNS(* EXCLUDE numero_id)) > 1,
                    any_value(alias(COLUMNS(* EXCLUDE numero_id))), NULL) AS "conflict_\0"
          FROM clientes GROUP BY numero_id) USING (numero_id)
    GROUP BY ALL
    HAVING record_count > 1
)
SELECT *, numero_id IN (SELECT numero_id FROM (FROM customer_dedup EXCEPT FROM clientes)
                        WHERE numero_id IS NOT NULL) AS is_blend
FROM repeated
