-- Chart points of the four trend reports.
SELECT 'daily' AS kind, strftime(sale_date, '%Y-%m-%d') AS label, daily_revenue AS value FROM ({daily_sales})
UNION ALL SELECT 'products', name, total_revenue FROM ({top_products})
UNION ALL SELECT 'payments', upper(coalesce(payment_method, '')), CAST(count AS DOUBLE) FROM ({payment_method_mix})
UNION ALL SELECT 'hourly',
       CAST(CASE WHEN hour % 12 = 0 THEN 12 ELSE hour % 12 END AS VARCHAR) || CASE WHEN hour < 12 THEN 'AM' ELSE 'PM' END,
       CAST(transaction_count AS DOUBLE) FROM ({hourly_trend})
