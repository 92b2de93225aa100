WITH RECURSIVE $session_itemsets,
trials AS (
    SELECT factor, k, factor * (SELECT coalesce(max(needed), 7) FROM minimum) AS min_support
    FROM (VALUES (1), (2), (4), (8)) f(factor), (VALUES (1), (2), (3), (4)) s(k)
),
outcomes AS (
    SELECT t.factor, t.k, p.itemset, p.support >= min_support AS is_flat,
        bool_and(f.support >= min_support - f.k // 2) AS is_falling
    FROM trials t
        JOIN (FROM parts SEMI JOIN frequent USING (itemset)) p ON len(p.itemset) = t.k
        JOIN frequent f ON f.itemset = p.part
    GROUP BY ALL
)
SELECT factor, k, min_support,
    count(*) FILTER (is_flat) AS flat_itemsets,
    count(*) FILTER (is_falling) AS falling_itemsets,
    count(*) FILTER (is_falling AND k > 1) * k AS rule_count
FROM trials LEFT JOIN outcomes USING (factor, k)
GROUP BY factor, k, min_support
