WITH $history_offers,
$family_events,
bought AS (
    SELECT DISTINCT user_id AS basket, family_no AS item, true AS taken
    FROM family_events
    WHERE event_type = 'SALE'
)
SELECT CAST(o.antecedent AS VARCHAR) AS antecedent, CAST(o.superset AS VARCHAR) AS superset,
    count(DISTINCT basket) AS offered_users, count(DISTINCT basket) FILTER (taken) AS buying_users,
    100 * (buying_users / offered_users) AS uptake
FROM offers o LEFT JOIN bought USING (basket, item)
WHERE rule_set = 'baseline'
GROUP BY o.antecedent, o.superset
