-- Each line's product tax class ('standard' when unknown, null or empty) and that class's rate.
WITH rates AS (SELECT name, arg_max(rate, id) AS rate FROM tax_rates GROUP BY name),
     l AS (SELECT DISTINCT id, product_id FROM transaction_lines),
     t AS (SELECT l.id AS line_id,
                  CASE WHEN p.tax_type IS NULL OR p.tax_type = '' THEN 'standard' ELSE p.tax_type END AS tax_type
           FROM l LEFT JOIN products p ON p.id = l.product_id)
SELECT t.line_id, t.tax_type,
       CAST(coalesce(r.rate, (SELECT rate FROM rates WHERE name = 'standard'), 0.12) AS DECIMAL(5, 4)) AS rate
FROM t LEFT JOIN rates r ON r.name = t.tax_type
