-- Scores, tiers and amounts as they stood at the close of the third quarter.
-- uses: scored_populations
SELECT numero_id, inversion_saldo_last, inversion_meses, score_adopcion, segmento_prioridad,
       monto_potencial_12m
FROM scored_populations
WHERE cut_day = DATE '2024-09-30'
