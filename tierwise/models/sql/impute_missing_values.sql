-- The master with its gaps filled from the pilot's customers.
-- uses: customer_dedup, pilot_levels
WITH modes AS (
    SELECT category, first(level ORDER BY frequency DESC, level) AS level
    FROM pilot_levels
    GROUP BY category
),
gapped AS (
    SELECT *, numero_id IN (SELECT numero_id FROM piloto) AS in_pilot,
           list_count([UNPACK(COLUMNS(* EXCLUDE numero_id)::VARCHAR)]) AS known
    FROM customer_dedup
),
filled AS (
    SELECT numero_id,
           ifnull(grupo_edad, (SELECT level FROM modes WHERE category = 1)) AS grupo_edad,
           ifnull(desc_genero, (SELECT level FROM modes WHERE category = 2)) AS desc_genero,
           ifnull(desc_segmento, (SELECT level FROM modes WHERE category = 3)) AS desc_segmento,
           ifnull(desc_tipo_de_vivienda, (SELECT level FROM modes WHERE category = 4))
               AS desc_tipo_de_vivienda,
           ifnull(COLUMNS('^(ingresos|total)_'),
                  median(if(in_pilot, COLUMNS('^(ingresos|total)_'), NULL)) OVER ()),
           known
    FROM gapped
)
SELECT * EXCLUDE known,
       (list_count([UNPACK(COLUMNS(* EXCLUDE (numero_id, known))::VARCHAR)]) - known)::INT
           AS filled_count
FROM filled
