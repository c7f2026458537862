-- The 12-month amount: capacity, modulated, capped and conservative.
-- uses: scored_customers
SELECT numero_id, COLUMNS('^monto_') FROM scored_customers
