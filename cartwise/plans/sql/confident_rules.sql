WITH RECURSIVE $session_itemsets,
$mined_rules
SELECT k, CAST(antecedent AS VARCHAR) AS antecedent, CAST(superset AS VARCHAR) AS superset,
    consequent, support, confidence
FROM mined_rules
WHERE 100 * support >= 60 * given
