WITH $history_offers,
$rule_counts
SELECT CAST(antecedent AS VARCHAR) AS antecedent, CAST(superset AS VARCHAR) AS superset,
    coalesce(fired_in, 0) AS fired_users, coalesce(fired_in - complete_in, 0) AS open_users
FROM rules LEFT JOIN rule_counts USING (rule_set, antecedent, superset)
WHERE rule_set = 'baseline'
