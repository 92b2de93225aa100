WITH $history_offers
SELECT basket AS user_id, item AS family_no,
    CASE min(rule_set) WHEN 'candidate' THEN 'added' ELSE 'removed' END AS status
FROM offers
WHERE rule_set IN ('baseline', 'candidate')
GROUP BY basket, item
HAVING count(DISTINCT rule_set) = 1
