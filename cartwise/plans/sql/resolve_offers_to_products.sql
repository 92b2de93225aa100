WITH $history_offers,
$logged_products,
sold AS (
    SELECT product_id, count(DISTINCT session_id) AS sessions
    FROM logged_products
    WHERE event_type = 'SALE' AND session_id <> ''
    GROUP BY product_id
),
best AS (
    SELECT DISTINCT ON (family_no) product_id, coalesce(sessions, 0) AS sale_sessions,
        TRY_CAST(substr(replace(family_id, ' ', ''), 3) AS BIGINT) AS family_no
    FROM product_catalog LEFT JOIN sold USING (product_id)
    WHERE product_id <> '' AND regexp_full_match(replace(family_id, ' ', ''), 'f-[0-9]{1,18}')
    ORDER BY family_no, sale_sessions DESC, product_id
)
SELECT user_id, family_no, product_id, sale_sessions
FROM (SELECT DISTINCT basket AS user_id, item AS family_no FROM offers WHERE rule_set = 'baseline')
    LEFT JOIN best USING (family_no)
