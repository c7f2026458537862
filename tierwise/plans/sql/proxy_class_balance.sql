-- Size and balancing weight of each class of the proxy label.
-- uses: proxy_label
SELECT target_proxy, count(*) AS customers,
       customers / (SELECT count(*) FROM proxy_label) AS share,
       sum(inversionista)::BIGINT AS inversionistas, sum(prospecto)::BIGINT AS prospectos,
       (SELECT count(*) / count(DISTINCT target_proxy) FROM proxy_label) / customers AS class_weight
FROM proxy_label
GROUP BY target_proxy
