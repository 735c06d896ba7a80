-- The active catalogue under the 'All' filter.
SELECT p.id, p.name, p.price, c.name AS category_name
FROM products p LEFT JOIN categories c ON c.id = p.category_id WHERE p.is_active
