-- Sale and line rows breaking NOT NULL, payment method, length, quantity or price rules.
WITH s AS (SELECT DISTINCT * FROM pos_transactions), l AS (SELECT DISTINCT * FROM transaction_lines),
flags AS (
  SELECT 'pos_transactions' AS table_name, id AS row_id, [
      CASE WHEN subtotal IS NULL OR tax_amount IS NULL OR total_amount IS NULL THEN 'not_null' END,
      CASE WHEN payment_method IS NOT NULL AND payment_method NOT IN ('cash', 'card', 'ewallet') THEN 'payment_method' END,
      CASE WHEN length(discount_type) > 20 OR length(refund_status) > 20 THEN 'length' END] AS r
  FROM s
  UNION ALL
  SELECT 'transaction_lines', id, [
      CASE WHEN quantity IS NULL OR unit_price IS NULL OR line_total IS NULL THEN 'not_null' END,
      CASE WHEN quantity <= 0 THEN 'nonpositive_quantity' END,
      CASE WHEN unit_price < 0 THEN 'negative_price' END]
  FROM l
)
SELECT table_name, row_id, list_sort(list_distinct(flatten(list(list_filter(r, lambda x: x IS NOT NULL))))) AS reasons
FROM flags GROUP BY table_name, row_id
HAVING len(list_distinct(flatten(list(list_filter(r, lambda x: x IS NOT NULL))))) > 0
