-- Needs baskets (scope, basket, item), minimum (scope, needed) and search (max_k, fall).
common AS (
    SELECT scope, basket, item
    FROM baskets JOIN minimum USING (scope)
    QUALIFY count(*) OVER (PARTITION BY scope, item) >= needed
),
grown AS (
    SELECT scope, [item] AS itemset, list(basket) AS holders FROM common GROUP BY scope, item
    UNION ALL
    SELECT scope, list_append(itemset, item), list(basket)
    FROM (SELECT scope, itemset, unnest(holders) AS basket FROM grown)
        JOIN common USING (scope, basket) JOIN minimum USING (scope), search
    WHERE item > itemset[-1] AND len(itemset) < max_k
    GROUP BY scope, itemset, item, needed, fall
    HAVING count(*) >= needed - fall * ((len(itemset) + 1) // 2)
),
parts AS (
    SELECT scope, itemset, support,
        list_filter(itemset, lambda member, i: (mask >> (i - 1)) & 1 = 1) AS part
    FROM (
        SELECT scope, itemset, len(holders) AS support, unnest(range(1, 1 << len(itemset))) AS mask
        FROM grown
    )
),
frequent AS (
    SELECT p.scope, CAST(len(p.itemset) AS INTEGER) AS k, p.itemset, p.support
    FROM parts p JOIN grown g ON g.scope = p.scope AND g.itemset = p.part
    GROUP BY p.scope, p.itemset, p.support
    HAVING count(*) = (1 << len(p.itemset)) - 1
)
