WITH RECURSIVE $rule_rows,
$owned,
strong AS (
    SELECT antecedent, superset, unnest(antecedent) AS family_no
    FROM rules
    WHERE rule_set = 'baseline' AND confidence >= 80
),
reached (user_id, family_no, round_no) USING KEY (user_id, family_no) AS (
    SELECT user_id, family_no, 0 FROM owned
    UNION
    SELECT DISTINCT user_id, family_no, (SELECT max(round_no) + 1 FROM reached)
    FROM (
        SELECT user_id, unnest(superset) AS family_no
        FROM recurring.reached JOIN strong USING (family_no)
        GROUP BY user_id, antecedent, superset
        HAVING count(*) = len(antecedent)
    ) ANTI JOIN recurring.reached USING (user_id, family_no)
)
FROM reached WHERE round_no > 0
