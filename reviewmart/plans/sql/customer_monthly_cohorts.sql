SELECT a.cohort_month,
       CAST(date_diff('month', a.cohort_month, a.month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_customers,
       CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size
FROM (
    SELECT m.customer_id, m.month, c.cohort_month
    FROM (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
          FROM stg_user_purchase WHERE NOT is_cancel AND customer_id IS NOT NULL AND invoice_date IS NOT NULL) m
    JOIN (SELECT customer_id, min(CAST(date_trunc('month', invoice_date) AS DATE)) AS cohort_month
          FROM stg_user_purchase WHERE NOT is_cancel AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
          GROUP BY customer_id) c USING (customer_id)
) a
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (
          SELECT customer_id, min(CAST(date_trunc('month', invoice_date) AS DATE)) AS cohort_month
          FROM stg_user_purchase WHERE NOT is_cancel AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
          GROUP BY customer_id) GROUP BY cohort_month) s USING (cohort_month)
GROUP BY 1, 2
