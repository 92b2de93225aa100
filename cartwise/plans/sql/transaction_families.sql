WITH $logged_products
SELECT day_id, user_id, session_id, products, event_type,
    list_sort(list(DISTINCT replace(family_id, ' ', ''))) AS families
FROM logged_products JOIN product_catalog USING (product_id)
WHERE replace(family_id, ' ', '') <> ''
GROUP BY ALL
