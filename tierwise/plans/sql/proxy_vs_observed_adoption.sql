-- Real adoption among the proxy label's profiles.
-- uses: proxy_label, app_use
WITH profiles AS (
    SELECT CASE WHEN inversionista = 1 THEN 'inversionista'
                WHEN prospecto = 1 THEN 'prospecto' ELSE 'ninguno' END AS profile,
           count(*) AS customers, count(*) FILTER (joined = 1) AS adopters,
           adopters / customers AS adoption_rate
    FROM proxy_label LEFT JOIN app_use USING (numero_id)
    GROUP BY profile
)
SELECT *, adopters / nullif(sum(adopters) OVER (), 0) AS share_of_adopters,
       adoption_rate / nullif(sum(adopters) OVER () / sum(customers) OVER (), 0) AS lift
FROM profiles
