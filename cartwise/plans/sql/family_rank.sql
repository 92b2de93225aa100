WITH RECURSIVE $session_baskets,
$pair_counts,
links AS (
    SELECT a, b, support / sum(support) OVER (PARTITION BY a) AS share,
        count(DISTINCT a) OVER () AS n
    FROM pair_counts
    WHERE support >= 7
),
walk AS (
    SELECT DISTINCT 0 AS step, a AS family_no, 1 / n AS score FROM links
    UNION ALL
    SELECT step + 1, b, 0.15 / n + 0.85 * sum(score * share)
    FROM walk JOIN links ON a = family_no
    WHERE step < 200
    GROUP BY step, b, n
)
SELECT family_no, score FROM walk WHERE step = 200
