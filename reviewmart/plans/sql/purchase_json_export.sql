SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country
FROM stg_user_purchase
