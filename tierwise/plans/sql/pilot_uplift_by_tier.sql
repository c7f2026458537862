-- The pilot's effect on adoption in each tier.
-- uses: observed_customers
WITH arms AS (
    SELECT numero_id, min(grupo) AS grupo
    FROM piloto
    WHERE grupo IN ('tratamiento', 'control')
    GROUP BY numero_id
    HAVING count(DISTINCT grupo) = 1
),
tiers AS (
    SELECT segmento_prioridad,
           count(*) FILTER (grupo = 'tratamiento') AS treated,
           count(*) FILTER (grupo = 'tratamiento' AND adopted = 1) AS treated_adopters,
           count(*) FILTER (grupo = 'control') AS controls,
           count(*) FILTER (grupo = 'control' AND adopted = 1) AS control_adopters,
           avg(adopted) FILTER (grupo = 'tratamiento') AS p,
           avg(adopted) FILTER (grupo = 'control') AS q
    FROM observed_customers JOIN arms USING (numero_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (p, q), p - q AS uplift,
       sqrt(p * (1 - p) / treated + q * (1 - q) / controls) AS std_error
FROM tiers
