-- Per id in the app's events: whether it ever joined, and its deposits less withdrawals.
SELECT numero_id, ifnull(bool_or(tipo = 'afiliacion'), false)::INT AS joined,
       sum(CASE tipo WHEN 'aporte' THEN monto WHEN 'retiro' THEN -monto END) AS net
FROM (SELECT DISTINCT * FROM app_eventos)
GROUP BY numero_id
