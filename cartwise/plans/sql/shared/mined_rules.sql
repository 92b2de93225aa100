mined_rules AS (
    SELECT s.scope, s.k, a.itemset AS antecedent, s.itemset AS superset, consequent, s.support,
        a.support AS given, 100 * (s.support / a.support) AS confidence
    FROM (SELECT *, unnest(itemset) AS consequent FROM frequent) s
        JOIN frequent a ON a.scope = s.scope
            AND a.itemset = list_filter(s.itemset, lambda member: member <> consequent)
)
