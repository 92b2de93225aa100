winners AS (
    SELECT product_id, change_id, CASE WHEN change_type = 'UPSERT' THEN family_id END AS family_id
    FROM catalog_changes
    WHERE change_type IN ('UPSERT', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
),
edited_catalog AS (
    SELECT product_id, replace(family_id, ' ', '') AS family_id, change_id FROM winners
    UNION
    SELECT product_id, replace(family_id, ' ', ''), NULL
    FROM product_catalog ANTI JOIN winners USING (product_id)
)
