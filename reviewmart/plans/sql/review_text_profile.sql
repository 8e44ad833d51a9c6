SELECT v.positive_review,
       CAST(count(r.positive_review) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE r.positive_review IS NOT NULL AND r.review_str IS NULL) AS BIGINT) AS null_texts,
       CAST(count(*) FILTER (WHERE length(r.review_str) = 0) AS BIGINT) AS empty_texts,
       avg(length(r.review_str)) AS avg_chars,
       CAST(max(length(r.review_str)) AS BIGINT) AS max_chars,
       CAST(count(*) FILTER (WHERE contains(r.review_str, '<br />')) AS BIGINT) AS with_html_breaks
FROM (VALUES (0), (1)) v(positive_review)
LEFT JOIN stg_movie_review r ON r.positive_review = v.positive_review
GROUP BY v.positive_review
