SELECT coalesce(i.order_id, p.order_id) AS order_id, i.items_total, p.paid,
       CASE WHEN i.items_total IS NULL THEN 'no_items'
            WHEN p.paid IS NULL THEN 'no_payment'
            WHEN abs(i.items_total - p.paid) <= 0.01 THEN 'match'
            ELSE 'mismatch' END AS outcome
FROM (SELECT order_id,
             CAST(sum(CAST(price AS DECIMAL(12,2)) + CAST(freight AS DECIMAL(12,2))) AS DECIMAL(22,2))
               AS items_total
      FROM (SELECT DISTINCT * FROM order_items) AS d WHERE price IS NOT NULL GROUP BY order_id) AS i
FULL OUTER JOIN (
      SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS paid
      FROM (SELECT DISTINCT * FROM order_payments) AS d GROUP BY order_id) AS p
  ON i.order_id = p.order_id
