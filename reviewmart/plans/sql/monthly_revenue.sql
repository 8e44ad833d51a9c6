SELECT CAST(year(invoice_date) AS INTEGER) AS year,
       CAST(month(invoice_date) AS INTEGER) AS month,
       country,
       CAST(count(DISTINCT invoice_number) AS BIGINT) AS invoices,
       CAST(sum(amount) AS DECIMAL(38,3)) AS net_amount,
       CAST(coalesce(sum(CASE WHEN NOT is_cancel AND amount > 0 THEN amount END), 0) AS DECIMAL(38,3)) AS gross_amount,
       CAST(coalesce(sum(CASE WHEN is_cancel THEN amount END), 0) AS DECIMAL(38,3)) AS cancelled_amount
FROM stg_user_purchase
WHERE invoice_date IS NOT NULL
GROUP BY 1, 2, 3
