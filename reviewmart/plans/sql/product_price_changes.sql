SELECT stock_code, sale_date, price, previous_price, CAST(price - previous_price AS DECIMAL(9,3)) AS change
FROM (
    SELECT stock_code, sale_date, price,
           lag(price) OVER (PARTITION BY stock_code ORDER BY sale_date) AS previous_price
    FROM (
        SELECT stock_code, CAST(invoice_date AS DATE) AS sale_date, min(unit_price) AS price
        FROM stg_user_purchase
        WHERE NOT is_cancel AND stock_code IS NOT NULL AND invoice_date IS NOT NULL AND unit_price IS NOT NULL
        GROUP BY 1, 2
    )
)
WHERE previous_price IS NOT NULL AND price <> previous_price
