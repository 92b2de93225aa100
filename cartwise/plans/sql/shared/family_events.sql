$logged_products,
family_events AS (
    SELECT logged_products.*,
        TRY_CAST(substr(replace(family_id, ' ', ''), 3) AS BIGINT) AS family_no
    FROM logged_products JOIN product_catalog USING (product_id)
    WHERE regexp_full_match(replace(family_id, ' ', ''), 'f-[0-9]{1,18}')
)
