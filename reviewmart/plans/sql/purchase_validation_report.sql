SELECT rule, CAST(rows AS BIGINT) AS rows, blocking FROM (
    SELECT 'invoice_number_too_long' AS rule, count(*) FILTER (WHERE length(invoice_number) > 10) AS rows, true AS blocking FROM user_purchase
    UNION ALL SELECT 'stock_code_too_long', count(*) FILTER (WHERE length(stock_code) > 20), true FROM user_purchase
    UNION ALL SELECT 'detail_too_long', count(*) FILTER (WHERE length(detail) > 1000), true FROM user_purchase
    UNION ALL SELECT 'country_too_long', count(*) FILTER (WHERE length(country) > 20), true FROM user_purchase
    UNION ALL SELECT 'bad_invoice_date', count(*) FILTER (WHERE invoice_date_text IS NOT NULL AND invoice_date_text <> '' AND invoice_ts IS NULL), true FROM purchase_checked
    UNION ALL SELECT 'null_invoice_date', count(*) FILTER (WHERE invoice_date IS NULL OR invoice_date = ''), false FROM user_purchase
    UNION ALL SELECT 'null_customer_id', count(*) FILTER (WHERE customer_id IS NULL), false FROM user_purchase
    UNION ALL SELECT 'null_quantity', count(*) FILTER (WHERE quantity IS NULL), false FROM user_purchase
    UNION ALL SELECT 'null_unit_price', count(*) FILTER (WHERE unit_price IS NULL), false FROM user_purchase
    UNION ALL SELECT 'negative_quantity', count(*) FILTER (WHERE quantity < 0), false FROM user_purchase
    UNION ALL SELECT 'repeated_line', coalesce(sum(n - 1), 0), false FROM (SELECT count(*) AS n FROM user_purchase GROUP BY invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country)
)
