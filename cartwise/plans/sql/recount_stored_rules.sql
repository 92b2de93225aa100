WITH $session_baskets,
$rule_rows,
$fired,
$rule_counts
SELECT CAST(antecedent AS VARCHAR) AS antecedent, CAST(superset AS VARCHAR) AS superset,
    coalesce(fired_in, 0) AS antecedent_baskets, coalesce(complete_in, 0) AS rule_baskets,
    confidence AS stored_confidence, 100 * (complete_in / fired_in) AS current_confidence
FROM rules LEFT JOIN rule_counts USING (rule_set, antecedent, superset, confidence)
WHERE rule_set = 'baseline' AND confidence IS NOT NULL
