SELECT order_id, item_seq, price FROM order_items
WHERE ship_limit_at >= TIMESTAMP '2018-01-01 00:00:00' AND ship_limit_at < TIMESTAMP '2018-02-01 00:00:00'
