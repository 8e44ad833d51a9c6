SELECT word, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT rid) AS BIGINT) AS reviews
FROM (
    SELECT rid, lower(unnest(regexp_extract_all(review_str, '[A-Za-z0-9]+'))) AS word
    FROM (SELECT row_number() OVER () AS rid, review_str FROM movie_review WHERE review_str IS NOT NULL)
)
GROUP BY word
