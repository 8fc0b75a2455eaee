SELECT * FROM (
  SELECT 'shop_orders' AS table_name, 'status_not_canonical' AS rule,
         count(*) FILTER (WHERE status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable',
                                               'invoiced', 'processing', 'created', 'approved')) AS violations
  FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'delivered_without_date',
         count(*) FILTER (WHERE lower(trim(status)) = 'delivered' AND delivered_at IS NULL) FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'delivered_before_purchase',
         count(*) FILTER (WHERE delivered_at < purchased_at) FROM shop_orders
  UNION ALL SELECT 'order_items', 'price_null', count(*) FILTER (WHERE price IS NULL) FROM order_items
  UNION ALL SELECT 'order_items', 'price_negative', count(*) FILTER (WHERE price < 0) FROM order_items
  UNION ALL SELECT 'order_items', 'freight_negative', count(*) FILTER (WHERE freight < 0) FROM order_items
  UNION ALL SELECT 'order_payments', 'installments_below_one',
         count(*) FILTER (WHERE installments < 1) FROM order_payments
  UNION ALL SELECT 'order_payments', 'value_negative',
         count(*) FILTER (WHERE payment_value < 0) FROM order_payments
  UNION ALL SELECT 'order_reviews', 'score_null', count(*) FILTER (WHERE score IS NULL) FROM order_reviews
  UNION ALL SELECT 'order_reviews', 'score_out_of_range',
         count(*) FILTER (WHERE NOT (score BETWEEN 1 AND 5)) FROM order_reviews
  UNION ALL SELECT 'buyers', 'zip_null', count(*) FILTER (WHERE zip_code IS NULL) FROM buyers
  UNION ALL SELECT 'buyers', 'zip_not_five_digits',
         count(*) FILTER (WHERE NOT regexp_full_match(zip_code, '[0-9]{5}')) FROM buyers
  UNION ALL SELECT 'geolocation', 'lat_out_of_range', count(*) FILTER (WHERE abs(lat) > 90) FROM geolocation
  UNION ALL SELECT 'geolocation', 'lng_out_of_range', count(*) FILTER (WHERE abs(lng) > 180) FROM geolocation
) AS r
