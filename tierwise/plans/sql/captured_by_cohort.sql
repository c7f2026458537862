-- The money that each month's new members bring in, month by month, against their estimate.
-- uses: scored_customers
WITH members AS (
    SELECT numero_id, monto_potencial_12m_conservador AS estimate,
           date_trunc('month', min(ts))::DATE AS cohort_month
    FROM scored_customers JOIN app_eventos USING (numero_id)
    WHERE tipo = 'afiliacion' AND ts IS NOT NULL
    GROUP BY ALL
),
cohorts AS (
    SELECT cohort_month, count(*) AS members, sum(estimate) AS estimated_conservative
    FROM members
    GROUP BY ALL
),
flows AS (
    SELECT cohort_month, date_diff('month', cohort_month, ts)::INT AS months_since_join,
           count(DISTINCT numero_id) FILTER (tipo != 'afiliacion') AS active_members,
           ifnull(sum(CASE tipo WHEN 'aporte' THEN monto WHEN 'retiro' THEN -monto END), 0)
               AS captured
    FROM (SELECT DISTINCT * FROM app_eventos) JOIN members USING (numero_id)
    WHERE tipo IN ('afiliacion', 'aporte', 'retiro') AND ts >= cohort_month
    GROUP BY ALL
)
SELECT cohort_month, months_since_join, members, estimated_conservative, active_members, captured,
       sum(captured) OVER (PARTITION BY cohort_month ORDER BY months_since_join)
           AS cumulative_captured,
       cumulative_captured / nullif(estimated_conservative, 0) AS capture_ratio
FROM flows JOIN cohorts USING (cohort_month)
