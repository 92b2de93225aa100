WITH RECURSIVE $session_itemsets,
extended AS (
    SELECT list_append(itemset, item) AS members, count(*) AS support
    FROM (SELECT itemset, unnest(holders) AS basket FROM grown WHERE len(itemset) IN (2, 3))
        JOIN common USING (basket)
    WHERE item > itemset[-1]
    GROUP BY itemset, item
),
candidates AS (
    SELECT members, e.support
    FROM (SELECT *, unnest(members) AS omitted FROM extended) e
        JOIN frequent ON itemset = list_filter(members, lambda member: member <> omitted)
    GROUP BY ALL
    HAVING count(*) = len(members)
)
SELECT CAST(len(members) AS INTEGER) AS k, CAST(members AS VARCHAR) AS itemset, support,
    greatest(0, needed - len(members) // 2 - support) AS shortfall
FROM candidates, minimum
