-- Non-null foreign keys without a parent row, for the five foreign keys.
SELECT DISTINCT 'products.category_id' AS fk_name, id AS row_id, category_id AS missing_id FROM products
  WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories)
UNION ALL SELECT DISTINCT 'pos_transactions.user_id', id, user_id FROM pos_transactions
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT DISTINCT 'transaction_lines.transaction_id', id, transaction_id FROM transaction_lines
  WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT id FROM pos_transactions)
UNION ALL SELECT DISTINCT 'transaction_lines.product_id', id, product_id FROM transaction_lines
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT DISTINCT 'held_transactions.cashier_id', id, cashier_id FROM held_transactions
  WHERE cashier_id IS NOT NULL AND cashier_id NOT IN (SELECT id FROM users)
