WITH $rule_rows,
sides AS (
    SELECT antecedent, superset,
        max(confidence) FILTER (rule_set = 'baseline') AS baseline_confidence,
        max(confidence) FILTER (rule_set = 'candidate') AS candidate_confidence
    FROM rules
    WHERE confidence IS NOT NULL AND rule_set IN ('baseline', 'candidate')
    GROUP BY ALL
)
SELECT CAST(antecedent AS VARCHAR) AS antecedent, CAST(superset AS VARCHAR) AS superset,
    baseline_confidence, candidate_confidence, candidate_confidence - baseline_confidence AS shift,
    CASE
        WHEN baseline_confidence IS NULL THEN 'added'
        WHEN candidate_confidence IS NULL THEN 'dropped'
        WHEN baseline_confidence = candidate_confidence THEN 'same'
        ELSE 'changed'
    END AS status
FROM sides
