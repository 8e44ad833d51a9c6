SELECT stock_code, CAST(count(*) AS BIGINT) AS descriptions, CAST(sum(n) AS BIGINT) AS lines,
       arg_min(detail, (-n, detail)) AS usual_detail
FROM (
    SELECT stock_code, detail, count(*) AS n FROM stg_user_purchase
    WHERE stock_code IS NOT NULL AND detail IS NOT NULL GROUP BY 1, 2
)
GROUP BY stock_code
HAVING count(*) >= 2
