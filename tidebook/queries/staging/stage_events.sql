SELECT id AS event_id, * EXCLUDE (id, properties) FROM product_events
