WITH fired_lines AS (FROM fired_rule_lines),
$consolidated
FROM consolidated
