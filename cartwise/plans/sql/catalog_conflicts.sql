WITH $logged_products,
listed AS (
    SELECT product_id, list_sort(list(DISTINCT replace(family_id, ' ', ''))) AS families
    FROM product_catalog
    WHERE product_id <> '' AND replace(family_id, ' ', '') <> ''
    GROUP BY product_id
)
SELECT product_id, families, count(DISTINCT nullif(session_id, '')) AS sessions
FROM listed LEFT JOIN logged_products USING (product_id)
WHERE len(families) > 1
GROUP BY ALL
