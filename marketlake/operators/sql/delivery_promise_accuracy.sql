SELECT p.seller_state, f.purchase_month AS month, count(*) AS order_count,
       avg(f.days_off) AS avg_days_off, stddev_samp(f.days_off) AS sd_days_off,
       avg(abs(f.days_off)) AS avg_abs_days_off,
       count(*) FILTER (WHERE f.days_off > 0) AS late_orders
FROM (SELECT DISTINCT i.order_id, coalesce(s.state, 'unknown') AS seller_state
      FROM f_items AS i LEFT JOIN d_seller AS s ON i.seller_id = s.seller_id) AS p
JOIN (SELECT order_id, purchase_month,
             date_diff('day', CAST(estimated_at AS DATE), CAST(delivered_at AS DATE)) AS days_off
      FROM f_orders WHERE delivery_seconds IS NOT NULL) AS f
  ON p.order_id = f.order_id
GROUP BY p.seller_state, f.purchase_month
