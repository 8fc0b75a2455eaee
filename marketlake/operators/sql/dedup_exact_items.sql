SELECT DISTINCT order_id, item_seq, product_id, seller_id, ship_limit_at, price, freight
FROM order_items
