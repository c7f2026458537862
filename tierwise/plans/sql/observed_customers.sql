-- The scored customers with what they really did in the app.
-- uses: scored_customers, app_use
SELECT scored_customers.*, ifnull(joined, 0) AS adopted, ifnull(net, 0) AS captured
FROM scored_customers LEFT JOIN app_use USING (numero_id)
