-- uses: kept_sales
SELECT DISTINCT ON (review_id)
    review_id, order_id, review_score, review_comment_title, review_comment_message,
    review_creation_date, review_answer_timestamp
FROM kept_sales
WHERE review_id IS NOT NULL
ORDER BY ALL NULLS LAST
