WITH RECURSIVE $session_itemsets,
$mined_rules,
outcomes AS (
    SELECT antecedent, consequent, r.support, given AS a, c.support AS b, total AS n,
        unnest(generate_series(r.support, least(given, c.support))) AS x
    FROM mined_rules r JOIN frequent c ON c.itemset = [consequent] JOIN minimum ON true
),
chances AS (
    SELECT *, max(chance) OVER (PARTITION BY antecedent, consequent) AS top
    FROM (
        SELECT *, lgamma(a + 1) + lgamma(b + 1) + lgamma(n - a + 1) + lgamma(n - b + 1)
            - lgamma(n + 1) - lgamma(x + 1) - lgamma(a - x + 1) - lgamma(b - x + 1)
            - lgamma(n - a - b + x + 1) AS chance
        FROM outcomes
    )
),
tested AS (
    SELECT CAST(antecedent AS VARCHAR) AS antecedent, consequent, support,
        support * n / (a * b) AS lift, (max(top) + ln(sum(exp(chance - top)))) / ln(10) AS log10_p
    FROM chances
    GROUP BY ALL
),
tests AS (
    SELECT sum((SELECT count(*) FROM frequent WHERE k = 1) - k) AS m FROM frequent WHERE k < 4
)
FROM tested
WHERE log10_p <= (
    SELECT max(log10_p)
    FROM (SELECT log10_p, row_number() OVER (ORDER BY log10_p) AS place FROM tested), tests
    WHERE log10_p <= log10(0.05 * place / m)
)
