WITH $edited_catalog
FROM edited_catalog WHERE product_id <> '' AND family_id <> ''
