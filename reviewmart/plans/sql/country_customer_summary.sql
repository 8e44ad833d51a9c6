SELECT country,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT invoice_number) AS BIGINT) AS invoices,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS guest_lines,
       CAST(sum(amount) AS DECIMAL(38,3)) AS net_amount
FROM stg_user_purchase
GROUP BY country
