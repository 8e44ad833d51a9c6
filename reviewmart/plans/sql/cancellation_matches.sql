SELECT c.invoice_number, c.stock_code, c.customer_id, c.invoice_date, c.quantity,
       s.sale_invoice, s.invoice_date AS sale_date
FROM (SELECT * FROM stg_user_purchase WHERE is_cancel) c
ASOF LEFT JOIN (
    SELECT customer_id, stock_code, invoice_date, max(invoice_number) AS sale_invoice
    FROM stg_user_purchase WHERE NOT is_cancel AND invoice_number IS NOT NULL
    GROUP BY ALL
) s ON c.customer_id = s.customer_id AND c.stock_code = s.stock_code AND c.invoice_date >= s.invoice_date
