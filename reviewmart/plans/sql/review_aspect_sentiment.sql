SELECT a.aspect, count(r.positive_review) AS reviews, CAST(coalesce(sum(r.positive_review), 0) AS BIGINT) AS positive,
       CASE WHEN count(r.positive_review) > 0 THEN sum(r.positive_review) / count(r.positive_review) END AS positive_share
FROM (VALUES ('story', 'story|plot|script|ending'), ('acting', 'cast|actor|actress|character'),
             ('music', 'music|score|soundtrack'), ('picture', 'camera|effects|lighting|editing')) AS a(aspect, words)
LEFT JOIN stg_movie_review r ON regexp_matches(r.review_str, '(^|[^A-Za-z0-9])(' || a.words || ')([^A-Za-z0-9]|$)', 'i')
GROUP BY a.aspect
