-- The live store's settings row with the currency symbol the clients show.
SELECT id, store_name, tax_rate, currency_symbol,
       CASE WHEN currency_symbol IS NULL OR currency_symbol = '' THEN '₱' ELSE currency_symbol END AS display_currency,
       receipt_footer, address
FROM store_settings WHERE id = 1
