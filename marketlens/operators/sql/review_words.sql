WITH r AS (
    SELECT review_score AS score, list_distinct(regexp_extract_all(
        strip_accents(lower(coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, ''))), '\p{L}+')) AS words
    FROM order_reviews
    WHERE review_score BETWEEN 1 AND 5
)
SELECT word, count(*) AS reviews, avg(score) AS avg_review_score,
    avg(score) - (SELECT avg(score) FROM r WHERE len(words) > 0) AS score_gap
FROM (SELECT score, unnest(words) AS word FROM r)
GROUP BY word
