purchase_checked AS (
    SELECT
        invoice_number, stock_code, detail, quantity, invoice_date AS invoice_date_text, unit_price, customer_id, country,
        CASE
            WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
            WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
        END AS invoice_ts
    FROM user_purchase
),
purchase_reasons AS (
    SELECT *,
        CASE
            WHEN length(invoice_number) > 10 THEN 'invoice_number_too_long'
            WHEN length(stock_code) > 20 THEN 'stock_code_too_long'
            WHEN length(detail) > 1000 THEN 'detail_too_long'
            WHEN length(country) > 20 THEN 'country_too_long'
            WHEN invoice_date_text IS NOT NULL AND invoice_date_text <> '' AND invoice_ts IS NULL THEN 'bad_invoice_date'
        END AS reason
    FROM purchase_checked
),
stg_user_purchase AS (
    SELECT invoice_number, stock_code, detail, quantity, invoice_ts AS invoice_date, unit_price,
           CAST(customer_id AS BIGINT) AS customer_id, country,
           quantity * unit_price AS amount,
           coalesce(starts_with(invoice_number, 'C'), false) AS is_cancel
    FROM purchase_reasons
    WHERE reason IS NULL
),
stg_movie_review AS (
    SELECT CAST(cid AS BIGINT) AS cid, CAST(id_review AS BIGINT) AS id_review,
        CASE WHEN regexp_matches(review_str,
            '(^|[^A-Za-z0-9])([Gg][Oo][Oo][Dd]|[Gg][Rr][Ee][Aa][Tt]|[Ee][Xx][Cc][Ee][Ll][Ee][Nn][Tt])([^A-Za-z0-9]|$)')
        THEN 1 ELSE 0 END AS positive_review,
        review_str
    FROM movie_review
),
customer_spend_all AS (
    SELECT customer_id, CAST(sum(amount) AS DECIMAL(38,3)) AS amount_collected
    FROM stg_user_purchase GROUP BY customer_id
)
