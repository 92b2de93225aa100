WITH $session_baskets,
$default_minimum,
$pair_counts
SELECT a AS antecedent, b AS consequent, support, 100 * (support / a_support) AS confidence
FROM pair_counts JOIN minimum USING (scope)
WHERE least(a_support, b_support) >= needed AND support >= needed - 1
