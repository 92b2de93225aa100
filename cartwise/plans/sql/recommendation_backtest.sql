WITH RECURSIVE $family_events,
baskets AS (
    SELECT DISTINCT 0 AS scope, session_id AS basket, family_no AS item
    FROM family_events
    WHERE session_id <> '' AND day_no < 56
),
$default_minimum,
search AS (SELECT 4 AS max_k, 0 AS fall),
$frequent,
sales AS (FROM family_events WHERE event_type = 'SALE' AND user_id <> ''),
history AS (SELECT DISTINCT user_id, family_no FROM sales WHERE day_no < 56),
later AS (SELECT user_id, family_no FROM sales WHERE day_no >= 56 EXCEPT FROM history),
measured AS (SELECT user_id FROM history INTERSECT SELECT user_id FROM later),
nearly_owned AS (
    SELECT user_id, itemset
    FROM (SELECT itemset, unnest(itemset) AS family_no FROM frequent) JOIN history USING (family_no)
        SEMI JOIN measured USING (user_id)
    GROUP BY ALL
    HAVING count(*) = len(itemset) - 1
),
offered AS (SELECT user_id, unnest(itemset) AS family_no FROM nearly_owned EXCEPT FROM history),
totals AS (
    SELECT (SELECT count(*) FROM measured) AS user_count,
        (SELECT count(*) FROM offered) AS recommended,
        (SELECT count(*) FROM later SEMI JOIN measured USING (user_id)) AS targets,
        (SELECT count(*) FROM offered JOIN later USING (user_id, family_no)) AS hits
)
SELECT *, hits / nullif(recommended, 0) AS hit_precision, hits / nullif(targets, 0) AS hit_recall
FROM totals
