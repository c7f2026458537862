-- The columns of the seven sources.
SELECT table_name AS source, column_name, ordinal_position, data_type = 'VARCHAR' AS is_text
FROM information_schema.columns
WHERE table_name IN ('clientes', 'estimador_ing', 'aho_cte', 'bolsillos', 'fiducuenta',
                     'inv_virtual_cdt', 'invesbot')
