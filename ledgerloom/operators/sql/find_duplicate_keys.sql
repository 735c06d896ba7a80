-- Key values held by two or more distinct rows: ids of every table, product skus, usernames.
WITH d AS (
  SELECT 'categories' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value FROM (SELECT DISTINCT * FROM categories)
  UNION ALL SELECT 'products', 'id', CAST(id AS VARCHAR) FROM (SELECT DISTINCT * FROM products)
  UNION ALL SELECT 'products', 'sku', sku FROM (SELECT DISTINCT * FROM products) WHERE sku IS NOT NULL
  UNION ALL SELECT 'users', 'id', CAST(id AS VARCHAR) FROM (SELECT DISTINCT * FROM users)
  UNION ALL SELECT 'users', 'username', username FROM (SELECT DISTINCT * FROM users) WHERE username IS NOT NULL
  UNION ALL SELECT 'pos_transactions', 'id', CAST(id AS VARCHAR) FROM (SELECT DISTINCT * FROM pos_transactions)
  UNION ALL SELECT 'transaction_lines', 'id', CAST(id AS VARCHAR) FROM (SELECT DISTINCT * FROM transaction_lines)
  UNION ALL SELECT 'held_transactions', 'id', CAST(id AS VARCHAR) FROM (SELECT DISTINCT * FROM held_transactions)
  UNION ALL SELECT 'tax_rates', 'id', CAST(id AS VARCHAR) FROM (SELECT DISTINCT * FROM tax_rates)
)
SELECT table_name, key_name, key_value, count(*)::BIGINT AS row_count FROM d
GROUP BY ALL HAVING count(*) > 1
