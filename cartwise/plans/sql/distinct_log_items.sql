WITH $logged_products
SELECT DISTINCT day_id, user_id, session_id, event_type, product_id FROM logged_products
