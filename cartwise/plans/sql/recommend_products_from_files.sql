WITH RECURSIVE $product_itemsets,
history AS (SELECT user_id, item FROM logged WHERE event_type = 'SALE'),
$recommendation_lists
FROM recommendation_lists
