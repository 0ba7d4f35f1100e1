-- uses: landed_items
SELECT DISTINCT ON (connector, resource, id) * FROM landed_items WHERE id IS NOT NULL ORDER BY arrival DESC
