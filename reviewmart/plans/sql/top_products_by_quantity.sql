SELECT CAST(row_number() OVER (ORDER BY net_units DESC NULLS LAST, stock_code ASC) AS INTEGER) AS rank,
       stock_code, net_units, lines
FROM (
    SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS net_units, CAST(count(*) AS BIGINT) AS lines
    FROM stg_user_purchase WHERE stock_code IS NOT NULL GROUP BY stock_code
)
ORDER BY net_units DESC NULLS LAST, stock_code ASC
LIMIT 20
