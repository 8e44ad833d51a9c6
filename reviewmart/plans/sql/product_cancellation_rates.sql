SELECT stock_code, sold_units, cancelled_units,
       CASE WHEN sold_units <> 0 THEN CAST(cancelled_units AS DOUBLE) / sold_units END AS cancel_rate
FROM (
    SELECT stock_code,
           CAST(coalesce(sum(CASE WHEN NOT is_cancel AND quantity > 0 THEN quantity END), 0) AS BIGINT) AS sold_units,
           CAST(coalesce(sum(CASE WHEN is_cancel THEN abs(quantity) END), 0) AS BIGINT) AS cancelled_units
    FROM stg_user_purchase WHERE stock_code IS NOT NULL GROUP BY stock_code
)
