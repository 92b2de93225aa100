rule_counts AS (
    SELECT scope, rule_set, antecedent, superset, confidence, count(*) AS fired_in,
        count(*) - count(is_open) AS complete_in
    FROM fired
        LEFT JOIN (
            SELECT DISTINCT scope, basket, rule_set, antecedent, superset, true AS is_open
            FROM offers
        ) USING (scope, basket, rule_set, antecedent, superset)
    GROUP BY ALL
)
