SELECT customer_id, last_purchase,
       CAST(date_diff('day', CAST(last_purchase AS DATE), DATE '2011-12-10') AS INTEGER) AS recency_days,
       frequency, monetary
FROM (
    SELECT customer_id,
           max(CASE WHEN NOT is_cancel THEN invoice_date END) AS last_purchase,
           CAST(count(DISTINCT CASE WHEN NOT is_cancel THEN invoice_number END) AS BIGINT) AS frequency,
           CAST(sum(amount) AS DECIMAL(38,3)) AS monetary
    FROM stg_user_purchase WHERE customer_id IS NOT NULL GROUP BY customer_id
)
