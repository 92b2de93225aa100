WITH RECURSIVE $session_baskets,
$default_minimum,
search AS (SELECT count(*) AS max_k, 1 AS fall FROM baskets),
$frequent
SELECT k, CAST(itemset AS VARCHAR) AS itemset, support, greatest(1, needed - k // 2) AS threshold
FROM frequent JOIN minimum USING (scope)
