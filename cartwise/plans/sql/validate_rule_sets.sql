WITH $rule_rows
SELECT count(*) AS matched_pairs, sum(abs(a.confidence - b.confidence)) AS total_deviation
FROM rule_rows a JOIN rule_rows b USING (antecedent, superset)
WHERE a.rule_set = 'baseline' AND b.rule_set = 'candidate'
    AND a.confidence IS NOT NULL AND b.confidence IS NOT NULL
HAVING count(*) > 0
