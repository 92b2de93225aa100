WITH $history_offers,
rated AS (
    SELECT basket AS user_id, item AS family_no, max(confidence) AS best, count(*) AS rule_count,
        first(antecedent ORDER BY confidence DESC, antecedent DESC) AS best_antecedent
    FROM offers
    WHERE rule_set = 'baseline' AND confidence IS NOT NULL
    GROUP BY basket, item
)
SELECT user_id,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY best DESC, rule_count DESC, family_no)
        AS INTEGER) AS slot,
    family_no, best AS confidence, rule_count, CAST(best_antecedent AS VARCHAR) AS reason
FROM rated
QUALIFY slot <= 10
