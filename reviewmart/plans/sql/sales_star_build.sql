, product AS (
    SELECT stock_code, arg_min(detail, {'n': -n, 'd': detail}) AS product_name, row_number() OVER (ORDER BY stock_code NULLS FIRST) AS id
    FROM (SELECT stock_code, detail, count(*) AS n FROM stg_user_purchase GROUP BY ALL) GROUP BY stock_code
),
customer AS (
    SELECT customer_id, min(invoice_date) AS customer_since, row_number() OVER (ORDER BY customer_id NULLS FIRST) AS id
    FROM stg_user_purchase GROUP BY customer_id
),
country AS (SELECT country, row_number() OVER (ORDER BY country NULLS FIRST) AS id FROM stg_user_purchase GROUP BY country)
SELECT l.invoice_number, l.invoice_date, p.id AS id_dim_product, p.stock_code, p.product_name,
       c.id AS id_dim_customer, c.customer_id, c.customer_since, k.id AS id_dim_country, k.country,
       l.quantity, CAST(l.amount AS DECIMAL(38,3)) AS amount
FROM stg_user_purchase l
LEFT JOIN product p ON l.stock_code = p.stock_code
LEFT JOIN customer c ON l.customer_id = c.customer_id
LEFT JOIN country k ON l.country = k.country
