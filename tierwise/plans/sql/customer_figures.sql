-- Categories, capacity and investment position on one row per customer.
-- uses: customer_dedup, customer_capacity, investment_position
SELECT master.*, capacity.* EXCLUDE numero_id, invested.* EXCLUDE numero_id
FROM customer_dedup AS master
JOIN customer_capacity AS capacity ON capacity.numero_id IS NOT DISTINCT FROM master.numero_id
JOIN investment_position AS invested ON invested.numero_id IS NOT DISTINCT FROM master.numero_id
