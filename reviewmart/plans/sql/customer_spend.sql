SELECT customer_id, amount_collected FROM customer_spend_all
