WITH tokens AS (
    SELECT user_id, unnest(regexp_split_to_array(replace(products, 'p-', ''), '[, ]')) AS token
    FROM shop_log
),
touched AS (
    SELECT DISTINCT user_id, TRY_CAST(token AS BIGINT) AS product_no
    FROM tokens
    WHERE user_id <> '' AND regexp_full_match(token, '[0-9]{1,18}')
)
SELECT user_id, list(product_no ORDER BY product_no) AS products, count(*) AS basket_size
FROM touched
GROUP BY user_id
