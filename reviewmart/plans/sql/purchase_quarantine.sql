SELECT invoice_number, stock_code, detail, quantity, invoice_date_text AS invoice_date, unit_price,
       CAST(customer_id AS BIGINT) AS customer_id, country, reason
FROM purchase_reasons
WHERE reason IS NOT NULL
