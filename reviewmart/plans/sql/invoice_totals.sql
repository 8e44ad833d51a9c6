SELECT invoice_number,
       min(customer_id) AS customer_id,
       min(invoice_date) AS invoice_date,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(38,3)) AS amount,
       starts_with(invoice_number, 'C') AS is_cancellation
FROM stg_user_purchase
WHERE invoice_number IS NOT NULL
GROUP BY invoice_number
