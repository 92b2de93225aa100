WITH $rule_rows,
rewritten AS MATERIALIZED (
    SELECT row_number() OVER () AS rule_no,
        'f-' || replace(trim(written_antecedent, '[]'), ', ', ' f-') AS antecedent,
        'f-' || replace(trim(written_superset, '[]'), ', ', ' f-') AS superset
    FROM rule_rows
    WHERE rule_set = 'baseline'
),
histories AS MATERIALIZED (
    SELECT row_number() OVER () AS history_no, * FROM stored_histories WHERE user_id <> ''
)
SELECT user_id, antecedent, superset
FROM (SELECT *, unnest(string_split(antecedent, ' ')) AS token FROM rewritten)
    JOIN (
        SELECT history_no, user_id, unnest(list_distinct(string_split(item_list, ' '))) AS token
        FROM histories
    ) USING (token)
GROUP BY rule_no, history_no, user_id, antecedent, superset
HAVING count(*) = len(string_split(antecedent, ' '))
