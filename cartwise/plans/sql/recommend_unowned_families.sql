WITH $history_offers
SELECT basket AS user_id, list_sort(list_distinct(list(item))) AS families
FROM (SELECT DISTINCT basket, rule_set FROM fired) LEFT JOIN offers USING (basket, rule_set)
WHERE rule_set = 'baseline'
GROUP BY basket
