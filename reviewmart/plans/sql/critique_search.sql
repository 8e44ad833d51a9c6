, texts AS (
    SELECT id_critique, regexp_extract_all(translate(critique_str, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9]+') AS words
    FROM (SELECT DISTINCT * FROM movie_critique) WHERE regexp_matches(critique_str, '[A-Za-z0-9]')
),
numbered AS (SELECT *, row_number() OVER () AS text_id, len(words) AS length FROM texts),
sizes AS (SELECT count(*) AS n, avg(length) AS length FROM numbered),
asked AS (
    SELECT search, unnest(string_split(search, ' ')) AS word
    FROM (VALUES ('orchestra and choir'), ('robot on a spaceship'), ('castle siege')) AS s(search)
),
found AS (
    SELECT a.search, a.word, t.text_id, t.id_critique, t.length, len(list_filter(t.words, lambda w: w = a.word)) AS f
    FROM asked a JOIN numbered t ON list_contains(t.words, a.word)
),
holding AS (SELECT search, word, count(*) AS n FROM found GROUP BY ALL),
scored AS (
    SELECT f.search, f.text_id, any_value(f.id_critique) AS id_critique,
           round(sum(ln(1 + (s.n - h.n + 0.5) / (h.n + 0.5)) * 2.2 * f.f / (f.f + 0.3 + 0.9 * f.length / s.length)), 6) AS score
    FROM found f JOIN holding h USING (search, word) CROSS JOIN sizes s GROUP BY f.search, f.text_id
)
SELECT search, CAST(row_number() OVER w AS INTEGER) AS rank, id_critique, score FROM scored
WINDOW w AS (PARTITION BY search ORDER BY score DESC, id_critique NULLS FIRST)
QUALIFY rank <= 10
