$log_fields,
listed AS (
    SELECT string_split(line_text, ';')[1] AS product_id,
        replace(string_split(line_text, ';')[2], ' ', '') AS family_id
    FROM catalog_lines
),
members AS (
    FROM (SELECT *, unnest(string_split(products, ',')) AS product_id FROM log_fields)
        JOIN listed USING (product_id)
    WHERE event_type IS NOT NULL AND product_id <> '' AND family_id <> ''
),
$merged_sessions
