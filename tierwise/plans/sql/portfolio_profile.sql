-- Size of the customer universe, product penetration and share of negative ids.
-- uses: investment_position
SELECT count(*) AS customers,
       avg(tiene_productos_inversion) AS share_investment,
       avg(tiene_productos_ahorro) AS share_savings,
       avg(usa_invesbot) AS share_invesbot,
       avg(ifnull(numero_id < 0, false)::INT) AS share_negative_id
FROM investment_position
