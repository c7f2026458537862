-- Customers and adoption for each mix of products.
-- uses: customer_dedup, app_use
WITH holders AS (
    SELECT (numero_id IN (SELECT numero_id FROM aho_cte)) AS has_aho_cte,
           (numero_id IN (SELECT numero_id FROM bolsillos)) AS has_bolsillos,
           (numero_id IN (SELECT numero_id FROM fiducuenta)) AS has_fiducuenta,
           (numero_id IN (SELECT numero_id FROM inv_virtual_cdt)) AS has_inv_virtual_cdt,
           (numero_id IN (SELECT numero_id FROM invesbot)) AS has_invesbot,
           joined
    FROM customer_dedup LEFT JOIN app_use USING (numero_id)
),
mixes AS (
    SELECT ifnull(COLUMNS('^has_'), false)::INT,
           count(*) AS customers, count(*) FILTER (joined = 1) AS adopters
    FROM holders
    GROUP BY ALL
)
SELECT * EXCLUDE adopters, customers / sum(customers) OVER () AS customer_share,
       adopters, adopters / customers AS adoption_rate
FROM mixes
