-- The till screen's totals: the live store's flat rate on the discounted subtotal, each part rounded.
WITH b AS ({basket_subtotals}), d AS ({resolve_discounts}),
rate AS (SELECT coalesce((SELECT max(tax_rate) FROM store_settings WHERE id = 1), 0.12) AS rate)
SELECT b.request_id,
       CAST(round(b.subtotal - d.discount, 2) AS DECIMAL(20, 2)) AS taxable,
       CAST(round((b.subtotal - d.discount) * rate.rate, 2) AS DECIMAL(20, 2)) AS tax,
       CAST(round((b.subtotal - d.discount) * (1 + rate.rate), 2) AS DECIMAL(20, 2)) AS total
FROM b JOIN d USING (request_id), rate
