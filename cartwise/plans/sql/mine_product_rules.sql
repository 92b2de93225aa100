WITH RECURSIVE $product_itemsets,
$mined_rules
SELECT k, CAST(antecedent AS VARCHAR) AS antecedent, CAST(superset AS VARCHAR) AS superset,
    confidence
FROM mined_rules
