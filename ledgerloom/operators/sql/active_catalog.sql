-- Active products with their category name.
SELECT p.id, p.name, p.price, p.unit_type, p.stock_quantity, p.category_id, p.tax_type, c.name AS category_name
FROM products p LEFT JOIN categories c ON c.id = p.category_id WHERE p.is_active
