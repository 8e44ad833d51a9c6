SELECT CAST(row_number() OVER (ORDER BY amount_collected DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, amount_collected
FROM customer_spend_all
WHERE customer_id IS NOT NULL AND amount_collected IS NOT NULL
ORDER BY amount_collected DESC, customer_id ASC
LIMIT 100
