WITH RECURSIVE $session_itemsets
SELECT k, CAST(itemset AS VARCHAR) AS itemset, support FROM frequent
