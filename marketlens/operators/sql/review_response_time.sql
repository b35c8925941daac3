WITH r AS (
  SELECT review_score, epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) AS wait,
    review_comment_message IS NOT NULL AND length(trim(review_comment_message)) > 0 AS commented
  FROM order_reviews
)
SELECT review_score::INTEGER AS review_score, count(*)::BIGINT AS reviews, count(wait)::BIGINT AS answered,
  (CASE WHEN (count(wait) * 3600000000) = 0 THEN NULL ELSE sign(sum(wait)) * sign(count(wait) * 3600000000) * ((2 * abs((sum(wait))::HUGEINT) * 10 + abs(count(wait) * 3600000000)) // (2 * abs(count(wait) * 3600000000))) / 10.0 END)::DOUBLE AS avg_response_hours,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(100 * count(*) FILTER (WHERE commented)) * sign(count(*)) * ((2 * abs((100 * count(*) FILTER (WHERE commented))::HUGEINT) * 100 + abs(count(*))) // (2 * abs(count(*)))) / 100.0 END)::DOUBLE AS pct_with_comment
FROM r GROUP BY review_score ORDER BY review_score NULLS LAST
