-- Columns, rows and ids of each source.
-- uses: source_columns, source_rows
SELECT source, column_names, count(source_rows.source) AS row_count,
       count(DISTINCT numero_id) AS distinct_ids, row_count - count(numero_id) AS null_id_rows,
       min(numero_id) AS min_id, max(numero_id) AS max_id
FROM (SELECT source, string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names
      FROM source_columns GROUP BY source)
LEFT JOIN source_rows USING (source)
GROUP BY source, column_names
