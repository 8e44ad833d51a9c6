SELECT w.word, CAST(count(r.review_str) AS BIGINT) AS reviews
FROM (VALUES ('good'), ('great'), ('excelent')) w(word)
LEFT JOIN movie_review r
  ON list_contains(list_transform(regexp_extract_all(r.review_str, '[A-Za-z0-9]+'), lambda x: lower(x)), w.word)
GROUP BY w.word
