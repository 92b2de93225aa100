WITH $family_events,
-- Scope 2f trains for fold f and scope 2f + 1 tests it.
baskets AS (
    SELECT DISTINCT 2 * held_out + CAST(day_no % 5 = held_out AS INTEGER) AS scope,
        (day_no % 5) || session_id AS basket, family_no AS item
    FROM family_events, range(5) folds(held_out)
    WHERE session_id <> '' AND day_no IS NOT NULL
),
$default_minimum,
$pair_counts,
trials AS (
    SELECT t.a, t.b,
        abs(100 * t.support / t.a_support - 100 * coalesce(h.support, 0) / i.support) AS deviation
    FROM pair_counts t
        JOIN minimum m ON m.scope = t.scope
        LEFT JOIN item_counts i ON i.scope = t.scope + 1 AND i.item = t.a
        LEFT JOIN pair_counts h ON h.scope = t.scope + 1 AND h.a = t.a AND h.b = t.b
    WHERE t.scope % 2 = 0 AND t.support >= needed
)
SELECT a AS antecedent, b AS consequent, CAST(count(*) AS INTEGER) AS folds_found,
    CAST(count(deviation) AS INTEGER) AS folds_tested, avg(deviation) AS mean_deviation
FROM trials
GROUP BY a, b
