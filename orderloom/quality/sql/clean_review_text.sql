-- uses: table_order_reviews
SELECT *, coalesce(len(string_split(review_comment_message, ' ')), 0)::INT AS word_count
FROM (
    SELECT review_id, order_id,
        if(review_score BETWEEN 1 AND 5, review_score, NULL) AS review_score,
        nullif(trim(regexp_replace(
            nfc_normalize(COLUMNS('^review_comment_.*')), '[ \t\r\n]+', ' ', 'g'
        ), ' '), '') AS '\0'
    FROM table_order_reviews
)
