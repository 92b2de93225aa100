WITH $session_baskets,
$pair_counts
SELECT a AS family_a, b AS family_b, support AS shared_baskets,
    support / (a_support + b_support - support) AS similarity
FROM pair_counts
WHERE a < b AND support >= 2 AND 5 * support >= 2 * (a_support + b_support - support)
