WITH $rule_rows,
valid AS (
    SELECT rule_set, k, antecedent, superset,
        max(confidence) AS confidence, count(*) AS source_rows
    FROM rule_rows
    WHERE len(superset) = k AND len(antecedent) = k - 1 AND list_has_all(superset, antecedent)
        AND rule_rows.confidence > 0 AND rule_rows.confidence <= 100
    GROUP BY ALL
)
SELECT rule_set, k, CAST(v.antecedent AS VARCHAR) AS antecedent,
    CAST(v.superset AS VARCHAR) AS superset,
    list_filter(v.superset, lambda member: NOT list_contains(v.antecedent, member))[1]
        AS consequent,
    confidence, source_rows
FROM valid v
