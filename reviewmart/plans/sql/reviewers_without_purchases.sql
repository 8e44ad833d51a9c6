SELECT CAST(cid AS BIGINT) AS cid, CAST(count(*) AS BIGINT) AS reviews
FROM movie_review
WHERE cid IS NOT NULL
  AND cid NOT IN (SELECT customer_id FROM stg_user_purchase WHERE customer_id IS NOT NULL)
GROUP BY 1
