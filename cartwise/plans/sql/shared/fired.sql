-- Needs baskets (scope, basket, item) and rules (rule_set, antecedent, superset, confidence).
fired AS (
    SELECT scope, basket, rule_set, antecedent, superset, confidence
    FROM (SELECT *, unnest(antecedent) AS item FROM rules) JOIN baskets USING (item)
    GROUP BY ALL
    HAVING count(*) = len(antecedent)
),
offers AS (
    SELECT *
    FROM (SELECT *, unnest(superset) AS item FROM fired)
        ANTI JOIN baskets USING (scope, basket, item)
)
