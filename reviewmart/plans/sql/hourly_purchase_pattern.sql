SELECT CAST(isodow(invoice_date) AS INTEGER) AS weekday,
       CAST(hour(invoice_date) AS INTEGER) AS hour,
       CAST(count(DISTINCT invoice_number) AS BIGINT) AS invoices,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(amount) AS DECIMAL(38,3)) AS net_amount
FROM stg_user_purchase
WHERE invoice_date IS NOT NULL
GROUP BY 1, 2
