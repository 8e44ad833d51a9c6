SELECT b.band,
       CAST(count(DISTINCT r.cid) AS BIGINT) AS reviewers,
       CAST(count(r.cid) AS BIGINT) AS reviews,
       CASE WHEN count(r.cid) > 0 THEN CAST(sum(r.positive_review) AS DOUBLE) / count(r.cid) END AS positive_rate
FROM (VALUES ('no_purchase'), ('under_100'), ('100_to_1000'), ('1000_plus')) b(band)
LEFT JOIN (
    SELECT m.cid, m.positive_review,
           CASE WHEN s.amount_collected IS NULL THEN 'no_purchase'
                WHEN s.amount_collected < 100 THEN 'under_100'
                WHEN s.amount_collected < 1000 THEN '100_to_1000'
                ELSE '1000_plus' END AS band
    FROM stg_movie_review m LEFT JOIN customer_spend_all s ON m.cid = s.customer_id
    WHERE m.cid IS NOT NULL
) r ON r.band = b.band
GROUP BY b.band
