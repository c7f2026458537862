-- How often each value of each category occurs among the pilot's customers.
-- uses: customer_dedup
WITH cells AS (
    SELECT unnest([1, 2, 3, 4]) AS category,
           unnest([grupo_edad, desc_genero, desc_segmento, desc_tipo_de_vivienda]) AS level
    FROM customer_dedup SEMI JOIN piloto USING (numero_id)
)
SELECT category, level, count(*) AS frequency FROM cells WHERE level IS NOT NULL GROUP BY ALL
