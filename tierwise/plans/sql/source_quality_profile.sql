-- Nulls, distinct values, empty texts, zeros and negatives per source column.
-- uses: source_columns
WITH as_text AS (
    SELECT 'clientes' AS source, COLUMNS(*)::VARCHAR FROM clientes
    UNION ALL BY NAME SELECT 'estimador_ing' AS source, COLUMNS(*)::VARCHAR FROM estimador_ing
    UNION ALL BY NAME SELECT 'aho_cte' AS source, COLUMNS(*)::VARCHAR FROM aho_cte
    UNION ALL BY NAME SELECT 'bolsillos' AS source, COLUMNS(*)::VARCHAR FROM bolsillos
    UNION ALL BY NAME SELECT 'fiducuenta' AS source, COLUMNS(*)::VARCHAR FROM fiducuenta
    UNION ALL BY NAME SELECT 'inv_virtual_cdt' AS source, COLUMNS(*)::VARCHAR FROM inv_virtual_cdt
    UNION ALL BY NAME SELECT 'invesbot' AS source, COLUMNS(*)::VARCHAR FROM invesbot
),
cells AS (
    FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE source)))
)
SELECT source, column_name, count(cells.source) AS row_count,
       row_count - count(cell) AS null_count,
       count(DISTINCT if(NOT is_text AND cell = '-0.0', '0.0', cell)) AS distinct_count,
       if(is_text, count(*) FILTER (cell = ''), NULL) AS empty_count,
       if(is_text, NULL, count(*) FILTER (try_cast(cell AS DOUBLE) = 0)) AS zero_count,
       if(is_text, NULL, count(*) FILTER (try_cast(cell AS DOUBLE) < 0)) AS negative_count
FROM source_columns LEFT JOIN cells USING (source, column_name)
GROUP BY source, column_name, is_text
