logged_products AS (
    SELECT *
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(day_id, 'd-[0-9]{1,4}')
                THEN CAST(substr(day_id, 3) AS INTEGER) END AS day_no,
            unnest(list_distinct(string_split(products, ','))) AS product_id
        FROM shop_log
    )
    WHERE product_id <> ''
)
