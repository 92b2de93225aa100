-- Needs frequent (k, itemset) and history (user_id, item).
firing AS (
    SELECT user_id, itemset
    FROM (SELECT itemset, unnest(itemset) AS item FROM frequent WHERE k > 1)
        JOIN history USING (item)
    GROUP BY ALL
    HAVING count(*) >= len(itemset) - 1
),
recommendation_lists AS (
    SELECT user_id, list(item ORDER BY item) AS recommended,
        coalesce(list(item ORDER BY item) FILTER (is_owned IS NULL), []) AS unowned
    FROM (SELECT DISTINCT user_id, unnest(itemset) AS item FROM firing)
        LEFT JOIN (SELECT *, true AS is_owned FROM history) USING (user_id, item)
    GROUP BY user_id
)
