WITH RECURSIVE $session_itemsets,
$mined_rules,
rivals AS (
    SELECT antecedent AS shorter, consequent, support AS hits, given AS tries FROM mined_rules
    UNION ALL
    SELECT [], itemset[1], support, total FROM frequent, minimum WHERE k = 1
)
SELECT CAST(r.antecedent AS VARCHAR) AS antecedent, consequent, confidence,
    confidence - max(100 * (hits / tries)) AS improvement
FROM mined_rules r JOIN rivals USING (consequent)
WHERE len(shorter) < len(r.antecedent) AND list_has_all(r.antecedent, shorter)
GROUP BY r.antecedent, consequent, confidence
HAVING bool_and(support * tries > hits * given)
