-- The customers with an id, and why they may not be offered the app on the latest cut day.
-- uses: customer_figures
SELECT *,
       CASE WHEN grupo_edad = '00-17' THEN 'age'
            WHEN numero_id IN (
                SELECT numero_id FROM restricciones
                WHERE ifnull(desde <= DATE '2025-01-31', true)
                  AND ifnull(hasta >= DATE '2025-01-31', true)) THEN 'restriction' END AS exclusion
FROM customer_figures
WHERE numero_id IS NOT NULL
