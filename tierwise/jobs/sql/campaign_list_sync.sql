-- What changes on the campaign list from the December to the January cut.
-- uses: scored_populations
SELECT numero_id,
       max(segmento_prioridad) FILTER (cut_day = DATE '2024-12-31') AS old_tier,
       max(segmento_prioridad) FILTER (cut_day = DATE '2025-01-31') AS new_tier,
       CASE WHEN old_tier = new_tier THEN 'keep' WHEN old_tier != new_tier THEN 'update'
            WHEN old_tier IS NULL THEN 'insert' ELSE 'delete' END AS sync_action
FROM scored_populations
WHERE cut_day >= DATE '2024-12-31' AND numero_id IS NOT NULL AND segmento_prioridad != 'Baja'
GROUP BY numero_id
