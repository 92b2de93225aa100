WITH $family_events,
sizes AS (
    SELECT 'session' AS grain, count(DISTINCT family_no) AS n
    FROM family_events WHERE session_id <> '' GROUP BY session_id
    UNION ALL
    SELECT 'user', count(DISTINCT family_no)
    FROM family_events WHERE user_id <> '' GROUP BY user_id
)
SELECT grain, n AS basket_size, count(*) AS baskets,
    CAST(count(*) AS HUGEINT) * n * (n - 1) / 2 AS pairs,
    CAST(count(*) AS HUGEINT) * n * (n - 1) * (n - 2) / 6 AS triples,
    CAST(count(*) AS HUGEINT) * n * (n - 1) * (n - 2) * (n - 3) / 24 AS quadruples
FROM sizes
GROUP BY grain, n
