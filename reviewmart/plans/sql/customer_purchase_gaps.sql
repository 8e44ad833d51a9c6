SELECT customer_id, invoice_number, invoice_date,
       lag(invoice_number) OVER w AS previous_invoice,
       lag(invoice_date) OVER w AS previous_date,
       CAST(date_diff('day', CAST(lag(invoice_date) OVER w AS DATE), CAST(invoice_date AS DATE)) AS INTEGER) AS gap_days
FROM (
    SELECT DISTINCT customer_id, invoice_number, invoice_date FROM stg_user_purchase
    WHERE NOT is_cancel AND customer_id IS NOT NULL AND invoice_number IS NOT NULL AND invoice_date IS NOT NULL
)
WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_number)
