SELECT relationship, CAST(coalesce(sum(n), 0) AS BIGINT) AS orphan_rows, count(n) AS orphan_keys
FROM (
  SELECT 'items_orders' AS relationship, order_id AS ref, count(*) AS n
  FROM (SELECT DISTINCT * FROM order_items) AS c
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders AS p WHERE p.order_id = c.order_id)
  GROUP BY 1, 2
  UNION ALL
  SELECT 'items_products', product_id, count(*) FROM (SELECT DISTINCT * FROM order_items) AS c
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products AS p WHERE p.product_id = c.product_id)
  GROUP BY 1, 2
  UNION ALL
  SELECT 'items_sellers', seller_id, count(*) FROM (SELECT DISTINCT * FROM order_items) AS c
  WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers AS p WHERE p.seller_id = c.seller_id)
  GROUP BY 1, 2
  UNION ALL
  SELECT 'payments_orders', order_id, count(*) FROM (SELECT DISTINCT * FROM order_payments) AS c
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders AS p WHERE p.order_id = c.order_id)
  GROUP BY 1, 2
  UNION ALL
  SELECT 'reviews_orders', order_id, count(*) FROM (SELECT DISTINCT * FROM order_reviews) AS c
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders AS p WHERE p.order_id = c.order_id)
  GROUP BY 1, 2
  UNION ALL
  SELECT 'orders_buyers', customer_id, count(*) FROM (SELECT DISTINCT * FROM shop_orders) AS c
  WHERE customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM buyers AS p WHERE p.customer_id = c.customer_id)
  GROUP BY 1, 2
  UNION ALL
  SELECT 'buyers_geolocation', z, count(*)
  FROM (SELECT DISTINCT *, CASE WHEN trim(zip_code) = '' THEN NULL
                                WHEN regexp_full_match(trim(zip_code), '[0-9]{1,4}')
                                  THEN lpad(trim(zip_code), 5, '0')
                                ELSE trim(zip_code) END AS z FROM buyers) AS c
  WHERE z IS NOT NULL AND z NOT IN (
    SELECT CASE WHEN regexp_full_match(trim(zip_code), '[0-9]{1,4}') THEN lpad(trim(zip_code), 5, '0')
                ELSE trim(zip_code) END
    FROM geolocation WHERE trim(zip_code) <> '')
  GROUP BY 1, 2
  UNION ALL
  SELECT 'sellers_geolocation', z, count(*)
  FROM (SELECT DISTINCT *, CASE WHEN trim(zip_code) = '' THEN NULL
                                WHEN regexp_full_match(trim(zip_code), '[0-9]{1,4}')
                                  THEN lpad(trim(zip_code), 5, '0')
                                ELSE trim(zip_code) END AS z FROM sellers) AS c
  WHERE z IS NOT NULL AND z NOT IN (
    SELECT CASE WHEN regexp_full_match(trim(zip_code), '[0-9]{1,4}') THEN lpad(trim(zip_code), 5, '0')
                ELSE trim(zip_code) END
    FROM geolocation WHERE trim(zip_code) <> '')
  GROUP BY 1, 2
  UNION ALL
  SELECT relationship, NULL, NULL
  FROM (VALUES ('items_orders'), ('items_products'), ('items_sellers'), ('payments_orders'),
               ('reviews_orders'), ('orders_buyers'), ('buyers_geolocation'),
               ('sellers_geolocation')) AS v(relationship)
) AS o
GROUP BY relationship
