-- Customers and amounts by the tiers held at two cuts.
-- uses: scored_populations
SELECT earlier.segmento_prioridad AS from_tier, later.segmento_prioridad AS to_tier,
       count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_tier) AS share_of_from,
       sum(earlier.monto_potencial_12m) AS monto_before,
       sum(later.monto_potencial_12m) AS monto_after
FROM scored_populations AS earlier
JOIN scored_populations AS later ON earlier.numero_id IS NOT DISTINCT FROM later.numero_id
WHERE earlier.cut_day = DATE '2024-07-31' AND later.cut_day = DATE '2025-01-31'
GROUP BY from_tier, to_tier
