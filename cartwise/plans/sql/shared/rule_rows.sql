rule_rows AS (
    SELECT rule_set, k, antecedent AS written_antecedent, superset AS written_superset,
        list_sort(list_distinct(TRY_CAST(antecedent AS BIGINT[]))) AS antecedent,
        list_sort(list_distinct(TRY_CAST(superset AS BIGINT[]))) AS superset,
        CASE WHEN regexp_full_match(confidence, '[0-9]+([.][0-9]+)?(E-[0-9]+)?')
            THEN TRY_CAST(confidence AS DOUBLE) END AS confidence
    FROM stored_rules
    WHERE regexp_full_match(stored_rules.antecedent, '\[[0-9]{1,18}(, [0-9]{1,18})*\]')
        AND regexp_full_match(stored_rules.superset, '\[[0-9]{1,18}(, [0-9]{1,18})*\]')
),
rules AS (
    SELECT rule_set, antecedent, superset, max(confidence) AS confidence
    FROM rule_rows
    GROUP BY ALL
)
