item_counts AS (SELECT scope, item, count(*) AS support FROM baskets GROUP BY scope, item),
pair_counts AS (
    SELECT p.*, x.support AS a_support, y.support AS b_support
    FROM (
        SELECT scope, x.item AS a, y.item AS b, count(*) AS support
        FROM baskets x JOIN baskets y USING (scope, basket)
        WHERE x.item <> y.item
        GROUP BY ALL
    ) p
        JOIN item_counts x ON x.scope = p.scope AND x.item = a
        JOIN item_counts y ON y.scope = p.scope AND y.item = b
)
