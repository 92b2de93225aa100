WITH $family_events,
baskets AS (
    SELECT DISTINCT 0 AS scope, session_id AS basket, family_no AS item
    FROM family_events
    WHERE session_id <> '' AND event_type = 'SALE'
),
$pair_counts
SELECT a AS family_no,
    CAST(row_number() OVER (PARTITION BY a ORDER BY support DESC, b) AS INTEGER) AS slot,
    b AS partner, support AS shared_baskets, 100 * (support / a_support) AS confidence
FROM pair_counts
QUALIFY slot <= 5
