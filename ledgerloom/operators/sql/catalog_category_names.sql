-- 'All', then distinct category names of the active catalogue by their lowest product id.
WITH a AS (SELECT p.id, c.name AS category_name FROM products p LEFT JOIN categories c ON c.id = p.category_id WHERE p.is_active),
     f AS (SELECT category_name, min(id) AS first_id FROM a GROUP BY category_name)
SELECT 1 AS position, 'All' AS category_name
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY first_id) AS INTEGER), category_name FROM f
