SELECT id_review, row_count, distinct_texts, distinct_cids, distinct_texts > 1 OR distinct_cids > 1 AS conflicting
FROM (
    SELECT CAST(id_review AS BIGINT) AS id_review, CAST(count(*) AS BIGINT) AS row_count,
           CAST(count(DISTINCT review_str) + max(CASE WHEN review_str IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_texts,
           CAST(count(DISTINCT cid) + max(CASE WHEN cid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_cids
    FROM movie_review WHERE id_review IS NOT NULL GROUP BY 1
)
WHERE row_count > 1
