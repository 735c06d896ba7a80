-- Taxable value and tax per month and tax class; a sale's discount is spread over its lines by value.
WITH rates AS (SELECT name, arg_max(rate, id) AS rate FROM tax_rates GROUP BY name),
     l AS (SELECT DISTINCT id, transaction_id, product_id, quantity, unit_price FROM transaction_lines),
     p AS (SELECT DISTINCT id, tax_type FROM products),
     s AS (SELECT DISTINCT id, created_at, discount_amount FROM pos_transactions
           WHERE refund_status = 'completed' AND created_at IS NOT NULL),
     v AS (SELECT l.transaction_id, coalesce(nullif(p.tax_type, ''), 'standard') AS tax_type, l.quantity * l.unit_price AS value
           FROM l LEFT JOIN p ON p.id = l.product_id),
     w AS (SELECT transaction_id, sum(value) AS whole FROM v GROUP BY transaction_id HAVING sum(value) > 0),
     x AS (SELECT date_trunc('month', s.created_at)::DATE AS sale_month, v.tax_type, s.id,
                  v.value::DOUBLE * (w.whole - coalesce(s.discount_amount, 0))::DOUBLE / w.whole::DOUBLE AS taxable
           FROM v JOIN w USING (transaction_id) JOIN s ON s.id = v.transaction_id)
SELECT x.sale_month, x.tax_type,
       CAST(coalesce(any_value(r.rate), (SELECT rate FROM rates WHERE name = 'standard'), 0.12) AS DECIMAL(5, 4)) AS rate,
       count(DISTINCT x.id) AS sale_count, sum(x.taxable) AS taxable,
       sum(x.taxable) * coalesce(any_value(r.rate), (SELECT rate FROM rates WHERE name = 'standard'), 0.12)::DOUBLE AS tax
FROM x LEFT JOIN rates r ON r.name = x.tax_type GROUP BY x.sale_month, x.tax_type
