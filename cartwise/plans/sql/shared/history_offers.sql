$rule_rows,
$owned,
baskets AS (SELECT 0 AS scope, user_id AS basket, family_no AS item FROM owned),
$fired
