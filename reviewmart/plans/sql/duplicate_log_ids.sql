SELECT id_review, row_count, distinct_documents, row_count - distinct_documents AS exact_repeats
FROM (
    SELECT CAST(id_review AS BIGINT) AS id_review, CAST(count(*) AS BIGINT) AS row_count,
           CAST(count(DISTINCT log) + max(CASE WHEN log IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_documents
    FROM log_reviews WHERE id_review IS NOT NULL GROUP BY 1
)
WHERE row_count > 1
