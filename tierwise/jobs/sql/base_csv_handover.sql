-- The scored base as it is read back from CSV: category placeholders become null.
-- uses: customer_scoring_job
SELECT numero_id,
       nullif(nullif(nullif(nullif(COLUMNS('^(grupo|desc)_'), ''), 'NA'), 'N/A'), 'None'),
       * EXCLUDE (numero_id, grupo_edad, desc_genero, desc_segmento, desc_tipo_de_vivienda)
FROM customer_scoring_job
