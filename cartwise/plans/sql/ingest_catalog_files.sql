WITH fields AS (
    SELECT string_split(line_text, ';')[1] AS product_id,
        replace(string_split(line_text, ';')[2], ' ', '') AS family_id
    FROM catalog_lines
),
listings AS (
    SELECT TRY_CAST(substr(product_id, 3) AS BIGINT) AS product_no,
        TRY_CAST(substr(family_id, 3) AS BIGINT) AS family_no, count(*) AS line_count
    FROM fields
    WHERE regexp_full_match(product_id, 'p-[0-9]{1,18}')
        AND regexp_full_match(family_id, 'f-[0-9]{1,18}')
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY product_no) AS family_count FROM listings
