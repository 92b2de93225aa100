WITH RECURSIVE $logged_products,
baskets AS (
    SELECT DISTINCT 0 AS scope, session_id AS basket, category AS item
    FROM logged_products JOIN product_catalog USING (product_id)
    WHERE session_id <> '' AND category <> ''
),
$default_minimum,
$falling_frequent,
$mined_rules
SELECT antecedent, consequent, support, confidence FROM mined_rules
