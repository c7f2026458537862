-- The adoption score and its six components.
-- uses: scored_customers
SELECT numero_id, COLUMNS('^c_'), score_adopcion FROM scored_customers
