-- The numeric features divided by their population deviation among the pilot's customers.
-- uses: integrated_customer_base
WITH features AS (
    SELECT numero_id, numero_id IN (SELECT numero_id FROM piloto) AS in_pilot,
           COLUMNS('^(estimador|(aho|bol)_(n_meses|saldo))')
    FROM integrated_customer_base
)
SELECT numero_id,
       COLUMNS('^(est|aho|bol)')
           / ifnull(nullif(stddev_pop(if(in_pilot, COLUMNS('^(est|aho|bol)'), NULL)) OVER (), 0), 1)
FROM features
