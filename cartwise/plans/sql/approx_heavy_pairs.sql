WITH $session_baskets,
$pair_counts
SELECT a AS family_a, b AS family_b, support AS estimated_support
FROM pair_counts
WHERE a < b
QUALIFY 10000 * support >= sum(support) OVER ()
