SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price,
       CAST(customer_id AS BIGINT) AS customer_id, country, CAST(count(*) AS BIGINT) AS copies
FROM user_purchase
GROUP BY ALL
HAVING count(*) > 1
