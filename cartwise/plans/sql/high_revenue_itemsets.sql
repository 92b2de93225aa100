WITH RECURSIVE earned AS (
    SELECT l_orderkey, TRY_CAST(substr(p_brand, 7) AS BIGINT) AS item,
        sum(TRY_CAST(round(100 * l_extendedprice) AS BIGINT)) AS cents
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE regexp_full_match(p_brand, 'Brand#[0-9]{1,18}')
        AND l_extendedprice > 0 AND l_extendedprice < 1e9 AND NOT isnan(l_extendedprice)
    GROUP BY ALL
),
held AS (
    SELECT l_orderkey, [item] AS itemset, cents FROM earned
    UNION ALL
    SELECT l_orderkey, list_append(itemset, item), held.cents + earned.cents
    FROM held JOIN earned USING (l_orderkey)
    WHERE item > itemset[-1]
)
SELECT CAST(len(itemset) AS INTEGER) AS k, CAST(itemset AS VARCHAR) AS itemset,
    count(*) AS support, CAST(sum(cents) AS BIGINT) AS revenue_cents
FROM held
GROUP BY held.itemset
HAVING count(*) >= 7 AND 2000 * sum(cents) >= (SELECT sum(cents) FROM earned)
