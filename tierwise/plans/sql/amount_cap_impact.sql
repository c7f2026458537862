-- Each tier's total amount with and without the cap.
-- uses: scored_customers
SELECT segmento_prioridad, count(*) AS customers,
       count(*) FILTER (monto_sin_tope > tope) AS capped_customers,
       sum(monto_sin_tope) AS total_uncapped, sum(monto_potencial_12m) AS total_capped,
       max(monto_sin_tope) AS largest_uncapped,
       total_capped / nullif(total_uncapped, 0) AS share_kept
FROM scored_customers
GROUP BY segmento_prioridad
