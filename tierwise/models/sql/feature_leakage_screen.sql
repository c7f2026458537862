-- Each numeric base column's ROC area for the proxy label, by the rank-sum formula.
-- uses: integrated_customer_base, proxy_label
WITH labelled AS (
    SELECT base.* EXCLUDE (numero_id, grupo_edad, desc_genero, desc_segmento,
                           desc_tipo_de_vivienda),
           target_proxy
    FROM integrated_customer_base AS base
    JOIN proxy_label ON proxy_label.numero_id IS NOT DISTINCT FROM base.numero_id
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM (UNPIVOT labelled ON COLUMNS(* EXCLUDE target_proxy) INTO NAME column_name VALUE figure)
    WINDOW rising AS (PARTITION BY column_name ORDER BY figure)
)
SELECT column_name,
       (avg(mid_rank) FILTER (target_proxy = 1) - (sum(target_proxy) + 1) / 2)
           / nullif(sum(1 - target_proxy), 0) AS auc_roc,
       regexp_matches(column_name, '^(estimador|(aho|bol)_(n_meses|saldo))') AS is_feature
FROM ranked
GROUP BY column_name
