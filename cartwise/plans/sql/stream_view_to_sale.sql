WITH $logged_products,
distinct_events AS (
    SELECT DISTINCT session_id, product_id, arrived_at, event_type
    FROM logged_products
    WHERE session_id <> ''
)
SELECT s.session_id, s.product_id, s.arrived_at AS sold_at, max(v.arrived_at) AS viewed_at
FROM (FROM distinct_events WHERE event_type = 'SALE') s
    LEFT JOIN (FROM distinct_events WHERE event_type = 'VIEW') v
        ON v.session_id = s.session_id AND v.product_id = s.product_id
        AND v.arrived_at BETWEEN s.arrived_at - INTERVAL 1 HOUR AND s.arrived_at
GROUP BY ALL
