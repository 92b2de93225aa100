WITH sales AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(day_id, 'd-[0-9]{1,4}')
            THEN CAST(substr(day_id, 3) AS INTEGER) END AS day_no
    FROM family_transactions
    WHERE event_type = 'SALE' AND user_id <> '' AND families <> ''
)
SELECT user_id, list(families ORDER BY day_no NULLS LAST, families) AS transactions,
    count(*) AS transaction_count
FROM sales
GROUP BY user_id
