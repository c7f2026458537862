-- One master record per customer, each column at its greatest value.
SELECT numero_id, max(COLUMNS(* EXCLUDE numero_id)) FROM clientes GROUP BY numero_id
