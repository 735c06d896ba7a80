-- Every distinct row of the eight ledger tables with the rules it breaks, per (table, id).
WITH c AS (SELECT DISTINCT * FROM categories), p AS (SELECT DISTINCT * FROM products),
     st AS (SELECT DISTINCT * FROM store_settings), u AS (SELECT DISTINCT * FROM users),
     s AS (SELECT DISTINCT * FROM pos_transactions), l AS (SELECT DISTINCT * FROM transaction_lines),
     r AS (SELECT DISTINCT * FROM tax_rates), h AS (SELECT DISTINCT * FROM held_transactions),
rules AS (
  SELECT 'categories' AS table_name, id AS row_id, [
      CASE WHEN name IS NULL THEN 'not_null' END,
      CASE WHEN length(name) > 100 THEN 'length' END] AS f FROM c
  UNION ALL SELECT 'products', id, [
      CASE WHEN name IS NULL OR price IS NULL THEN 'not_null' END,
      CASE WHEN unit_type IS NOT NULL AND unit_type NOT IN ('quantity', 'weight') THEN 'domain' END,
      CASE WHEN length(name) > 150 OR length(sku) > 50 OR length(tax_type) > 20 THEN 'length' END,
      CASE WHEN sku IS NOT NULL AND sku IN (SELECT sku FROM p GROUP BY sku HAVING count(*) > 1) THEN 'duplicate_key' END,
      CASE WHEN category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories) THEN 'orphan' END] FROM p
  UNION ALL SELECT 'store_settings', id, [
      CASE WHEN store_name IS NULL OR tax_rate IS NULL THEN 'not_null' END] FROM st
  UNION ALL SELECT 'users', id, [
      CASE WHEN username IS NULL OR full_name IS NULL OR role IS NULL THEN 'not_null' END,
      CASE WHEN role IS NOT NULL AND role NOT IN ('cashier', 'manager') THEN 'domain' END,
      CASE WHEN length(username) > 50 OR length(full_name) > 150 THEN 'length' END,
      CASE WHEN username IS NOT NULL AND username IN (SELECT username FROM u GROUP BY username HAVING count(*) > 1) THEN 'duplicate_key' END] FROM u
  UNION ALL SELECT 'pos_transactions', id, [
      CASE WHEN subtotal IS NULL OR tax_amount IS NULL OR total_amount IS NULL THEN 'not_null' END,
      CASE WHEN payment_method IS NOT NULL AND payment_method NOT IN ('cash', 'card', 'ewallet') THEN 'domain' END,
      CASE WHEN length(discount_type) > 20 OR length(refund_status) > 20 THEN 'length' END,
      CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users) THEN 'orphan' END] FROM s
  UNION ALL SELECT 'transaction_lines', id, [
      CASE WHEN quantity IS NULL OR unit_price IS NULL OR line_total IS NULL THEN 'not_null' END,
      CASE WHEN (transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT id FROM pos_transactions))
             OR (product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)) THEN 'orphan' END] FROM l
  UNION ALL SELECT 'tax_rates', id, [
      CASE WHEN name IS NULL OR rate IS NULL THEN 'not_null' END,
      CASE WHEN length(name) > 50 THEN 'length' END] FROM r
  UNION ALL SELECT 'held_transactions', id, [
      CASE WHEN cart_data IS NULL THEN 'not_null' END,
      CASE WHEN length(label) > 100 THEN 'length' END,
      CASE WHEN cashier_id IS NOT NULL AND cashier_id NOT IN (SELECT id FROM users) THEN 'orphan' END] FROM h
),
per_id AS (
  SELECT table_name, row_id,
         list_distinct(flatten(list(list_filter(f, lambda x: x IS NOT NULL)))
                       || CASE WHEN count(*) > 1 THEN ['duplicate_key'] ELSE [] END) AS r_raw
  FROM rules GROUP BY table_name, row_id
)
SELECT table_name, row_id, CASE WHEN len(r) > 0 THEN 'rejected' ELSE 'valid' END AS status, list_sort(r) AS reasons
FROM (SELECT table_name, row_id, list_distinct(r_raw) AS r FROM per_id)
