WITH RECURSIVE $session_baskets,
$default_minimum,
search AS (SELECT count(*) AS max_k, 0 AS fall FROM baskets),
$frequent
SELECT k, CAST(f.itemset AS VARCHAR) AS itemset, f.support, count(p.itemset) = 0 AS is_maximal
FROM frequent f LEFT JOIN (FROM parts WHERE part <> itemset) p ON p.part = f.itemset
GROUP BY k, f.itemset, f.support
HAVING coalesce(max(p.support), 0) < f.support
