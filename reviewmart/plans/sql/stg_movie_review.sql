SELECT cid, id_review, positive_review FROM stg_movie_review
