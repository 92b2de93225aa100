WITH RECURSIVE $session_baskets,
$pair_counts,
links AS (FROM pair_counts WHERE support >= 7 AND 10 * support >= a_support + b_support - support),
reached AS (
    SELECT item AS origin, item AS family_no FROM item_counts
    UNION
    SELECT origin, b FROM reached JOIN links ON a = family_no WHERE b > origin
)
SELECT family_no, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT family_no, min(origin) AS cluster_id FROM reached GROUP BY family_no)
