SELECT a.category AS category_a, b.category AS category_b, count(DISTINCT a.order_id) AS order_count
FROM b_order_category AS a JOIN b_order_category AS b
  ON a.order_id = b.order_id AND a.category < b.category
GROUP BY 1, 2
