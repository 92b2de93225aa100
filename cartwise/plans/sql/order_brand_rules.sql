WITH RECURSIVE baskets AS (
    SELECT DISTINCT 0 AS scope, l_orderkey AS basket, TRY_CAST(substr(p_brand, 7) AS BIGINT) AS item
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE regexp_full_match(p_brand, 'Brand#[0-9]{1,18}')
),
minimum AS (
    SELECT 0 AS scope, greatest(7, ceil(count(DISTINCT basket) / 300)) AS needed FROM baskets
),
$falling_frequent,
$mined_rules
SELECT k, CAST(antecedent AS VARCHAR) AS antecedent, CAST(superset AS VARCHAR) AS superset,
    confidence
FROM mined_rules
