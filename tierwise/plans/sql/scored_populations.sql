-- Score, tier and amount within each population: all customers, the eligible ones, and every cut.
-- uses: customer_figures, screened_customers, figures_at_cuts
WITH members AS (
    SELECT 'all' AS population, * FROM customer_figures
    UNION ALL BY NAME
    SELECT 'eligible' AS population, * FROM screened_customers WHERE exclusion IS NULL
    UNION ALL BY NAME
    SELECT 'cut' AS population, * FROM figures_at_cuts
),
amounts AS (
    SELECT *, [greatest(x, 0) FOR x IN
        [ingreso_disponible_mensual, riqueza_neta, inversion_saldo_last, estimador_ingreso]] AS x
    FROM members
),
scales AS (
    SELECT *, [quantile_cont(x[1], 0.95) OVER peers, quantile_cont(x[2], 0.95) OVER peers,
               quantile_cont(x[3], 0.95) OVER peers, quantile_cont(x[4], 0.95) OVER peers] AS q
    FROM amounts
    WINDOW peers AS (PARTITION BY population, cut_day)
),
on_log_scale AS (
    SELECT *, [if(q[i] > 0, least(1, ln(1 + x[i]) / ln(1 + q[i])), 0) FOR i IN [1, 2, 3, 4]] AS c
    FROM scales
),
scores AS (
    SELECT * EXCLUDE (x, q, c),
           c[1] AS c_ingreso, c[2] AS c_riqueza, c[3] AS c_saldo,
           least(1, inversion_meses / 13) AS c_meses,
           c[4] AS c_estimador, tiene_productos_inversion::DOUBLE AS c_producto,
           least(1, 0.28 * c_ingreso + 0.24 * c_riqueza + 0.18 * c_saldo + 0.12 * c_meses
                    + 0.10 * c_estimador + 0.08 * c_producto) AS score_adopcion,
           1.8 * ingreso_disponible_mensual + 0.015 * riqueza_neta + 0.06 * x[3] AS monto_base,
           monto_base * (0.40 + 0.60 * score_adopcion) AS monto_sin_tope
    FROM on_log_scale
),
thresholds AS (
    SELECT *, quantile_cont(score_adopcion, 0.95) OVER peers AS cut_alta,
           quantile_cont(score_adopcion, 0.80) OVER peers AS cut_media,
           quantile_cont(monto_sin_tope, 0.99) OVER peers AS tope
    FROM scores
    WINDOW peers AS (PARTITION BY population, cut_day)
)
SELECT *,
       CASE WHEN score_adopcion >= cut_alta THEN 'Alta'
            WHEN score_adopcion >= cut_media THEN 'Media' ELSE 'Baja' END AS segmento_prioridad,
       least(monto_sin_tope, tope) AS monto_potencial_12m,
       0.30 * monto_potencial_12m AS monto_potencial_12m_conservador
FROM thresholds
