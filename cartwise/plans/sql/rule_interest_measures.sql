WITH RECURSIVE $session_itemsets,
$mined_rules
SELECT CAST(antecedent AS VARCHAR) AS antecedent, CAST(superset AS VARCHAR) AS superset,
    consequent, r.support, confidence,
    r.support * total / (given * c.support) AS lift,
    (r.support * total - given * c.support) / (total * total) AS leverage,
    given * (total - c.support) / nullif(total * (given - r.support), 0) AS conviction
FROM mined_rules r JOIN frequent c ON c.itemset = [consequent], minimum
