-- The 17 features and the proxy label per customer.
-- uses: integrated_customer_base, proxy_label
SELECT base.numero_id,
       nullif(nullif(nullif(nullif(COLUMNS('^(grupo|desc)_'), ''), 'NA'), 'N/A'), 'None'),
       estimador_ingreso, COLUMNS('^(aho|bol)_(n_meses|saldo)'), target_proxy
FROM integrated_customer_base AS base
JOIN proxy_label ON proxy_label.numero_id IS NOT DISTINCT FROM base.numero_id
