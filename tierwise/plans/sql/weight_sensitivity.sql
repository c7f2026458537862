-- Tier changes when one score component is left out. A tier's height is 0, 1 or 2 for Alta.
-- uses: score_components
WITH scenarios AS (
    SELECT dropped.component AS dropped_component, dropped.numero_id,
           list_position(['Baja', 'Media', 'Alta'], dropped.segmento_prioridad) - 1 AS before,
           sum(kept.strength * kept.weight / (1 - dropped.weight) ORDER BY kept.place) AS score
    FROM score_components AS dropped
    JOIN score_components AS kept
        ON kept.numero_id IS NOT DISTINCT FROM dropped.numero_id AND kept.place != dropped.place
    GROUP BY ALL
),
moves AS (
    SELECT *, (score >= quantile_cont(score, 0.80) OVER peers)::INT
              + (score >= quantile_cont(score, 0.95) OVER peers)::INT AS after
    FROM scenarios
    WINDOW peers AS (PARTITION BY dropped_component)
)
SELECT dropped_component,
       count(*) FILTER (after > before) AS moved_up,
       count(*) FILTER (after < before) AS moved_down,
       count(*) FILTER (after = 2) AS alta_customers,
       avg((after = 2)::INT) FILTER (before = 2) AS alta_retained
FROM moves
GROUP BY ALL
