-- The indicator position of each category value among the levels of the pilot's customers.
-- uses: customer_dedup, pilot_levels
WITH places AS (
    SELECT *, (row_number() OVER (ORDER BY category, level) - 1)::INT AS place FROM pilot_levels
)
SELECT numero_id,
       (SELECT place FROM places WHERE category = 1 AND level = grupo_edad) AS pos_grupo_edad,
       (SELECT place FROM places WHERE category = 2 AND level = desc_genero) AS pos_desc_genero,
       (SELECT place FROM places WHERE category = 3 AND level = desc_segmento) AS pos_desc_segmento,
       (SELECT place FROM places WHERE category = 4 AND level = desc_tipo_de_vivienda)
           AS pos_desc_tipo_de_vivienda,
       (SELECT count(*)::INT FROM places) AS vector_size
FROM customer_dedup
