-- The id and the amount of every row of the seven sources.
-- uses: snapshots
SELECT ledger AS source, numero_id, saldo AS amount FROM snapshots
UNION ALL SELECT 'estimador_ing', numero_id, estimador_ingreso FROM estimador_ing
UNION ALL SELECT 'clientes', numero_id, NULL FROM clientes
