WITH RECURSIVE $session_itemsets
SELECT CAST(part AS VARCHAR) AS antecedent,
    CAST(list_filter(p.itemset, lambda member: NOT list_contains(part, member)) AS VARCHAR)
        AS consequent,
    p.support, 100 * (p.support / a.support) AS confidence
FROM (FROM parts SEMI JOIN frequent USING (itemset)) p JOIN frequent a ON a.itemset = p.part
WHERE len(p.itemset) - len(part) >= 2
