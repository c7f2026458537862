-- What integration keeps and drops of each source, and the customers that it does not cover.
-- uses: source_columns, source_rows
WITH sorted_out AS (
    SELECT *, CASE WHEN numero_id IS NULL THEN 'no_id'
                   WHEN numero_id IN (SELECT numero_id FROM clientes) THEN 'matched'
                   ELSE 'orphan' END AS fate
    FROM source_rows
)
SELECT source,
       count(*) FILTER (fate = 'matched') AS matched_rows,
       count(*) FILTER (fate = 'orphan') AS orphan_rows,
       count(*) FILTER (fate = 'no_id') AS null_id_rows,
       count(DISTINCT numero_id) FILTER (fate = 'matched') AS matched_ids,
       count(DISTINCT numero_id) FILTER (fate = 'orphan') AS orphan_ids,
       (SELECT count(DISTINCT numero_id) FROM clientes) - matched_ids AS uncovered_customers,
       ifnull(sum(amount) FILTER (fate = 'matched'), 0) AS matched_amount,
       ifnull(sum(amount) FILTER (fate != 'matched'), 0) AS dropped_amount
FROM (SELECT DISTINCT source FROM source_columns WHERE source != 'clientes')
LEFT JOIN sorted_out USING (source)
GROUP BY source
