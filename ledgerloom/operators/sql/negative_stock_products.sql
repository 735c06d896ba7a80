-- Products whose recorded stock is below zero.
SELECT id, name, is_active, stock_quantity FROM products WHERE stock_quantity < 0
