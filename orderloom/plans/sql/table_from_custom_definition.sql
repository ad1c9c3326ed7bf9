-- uses: checked_sales
SELECT DISTINCT ON (review_id, order_id)
    review_id, order_id, review_score, review_comment_title, review_comment_message,
    review_creation_date, review_answer_timestamp
FROM checked_sales
WHERE review_id IS NOT NULL
    AND (reject_reason IS NULL OR reject_reason = 'status' AND order_status = 'canceled')
ORDER BY ALL NULLS LAST
