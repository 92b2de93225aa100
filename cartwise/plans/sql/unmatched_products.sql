WITH $logged_products
SELECT product_id,
    CASE WHEN product_id IN (SELECT product_id FROM product_catalog)
        THEN 'no_family' ELSE 'unlisted' END AS reason,
    count(*) AS log_rows,
    count(*) FILTER (event_type = 'SALE') AS sale_rows,
    count(DISTINCT nullif(session_id, '')) AS sessions
FROM logged_products
    ANTI JOIN (FROM product_catalog WHERE replace(family_id, ' ', '') <> '') USING (product_id)
GROUP BY product_id
