WITH RECURSIVE $session_baskets,
-- Counts within the small baskets alone give a support that each size's top hundred must reach.
small AS (FROM baskets QUALIFY count(*) OVER (PARTITION BY basket) <= 12),
small_pairs AS (
    SELECT basket, x.item AS a, y.item AS b
    FROM small x JOIN small y USING (basket)
    WHERE x.item < y.item
),
minimum AS (
    SELECT 0 AS scope, least(
        coalesce((
            SELECT count(*) FROM small_pairs GROUP BY a, b ORDER BY 1 DESC LIMIT 1 OFFSET 99
        ), 1),
        coalesce((
            SELECT count(*) FROM small_pairs JOIN small USING (basket) WHERE item > b
            GROUP BY a, b, item ORDER BY 1 DESC LIMIT 1 OFFSET 99
        ), 1)
    ) AS needed
),
search AS (SELECT 3 AS max_k, 0 AS fall),
$frequent
SELECT k, CAST(itemset AS VARCHAR) AS itemset, support,
    CAST(rank() OVER (PARTITION BY k ORDER BY support DESC) AS INTEGER) AS support_rank
FROM frequent
WHERE k > 1
QUALIFY support_rank <= 100
