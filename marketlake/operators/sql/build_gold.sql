SELECT 'dim_date' AS table_name, count(*) AS rows FROM (
SELECT CAST(d AS DATE) AS date,
       CAST(date_trunc('month', d) AS DATE) AS month_start,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(isodow(d) AS INTEGER) AS iso_weekday
FROM (SELECT unnest(generate_series(min(CAST(purchased_at AS DATE)),
                                    max(CAST(purchased_at AS DATE)), INTERVAL 1 DAY)) AS d
      FROM s_orders) AS t
) AS dim_date
UNION ALL
SELECT 'dim_customer' AS table_name, count(*) AS rows FROM (
SELECT * FROM d_customer
) AS dim_customer
UNION ALL
SELECT 'dim_seller' AS table_name, count(*) AS rows FROM (
SELECT * FROM d_seller
) AS dim_seller
UNION ALL
SELECT 'dim_product' AS table_name, count(*) AS rows FROM (
SELECT * FROM d_product
) AS dim_product
UNION ALL
SELECT 'dim_payment_type' AS table_name, count(*) AS rows FROM (
SELECT payment_type,
       array_to_string(list_transform(string_split(replace(payment_type, '_', ' '), ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS label
FROM (SELECT DISTINCT payment_type FROM order_payments) AS t
) AS dim_payment_type
UNION ALL
SELECT 'fact_order_items' AS table_name, count(*) AS rows FROM (
SELECT * FROM f_items
) AS fact_order_items
UNION ALL
SELECT 'fact_orders' AS table_name, count(*) AS rows FROM (
SELECT * FROM f_orders
) AS fact_orders
UNION ALL
SELECT 'fact_payments' AS table_name, count(*) AS rows FROM (
SELECT * FROM f_payments
) AS fact_payments
UNION ALL
SELECT 'fact_reviews' AS table_name, count(*) AS rows FROM (
SELECT * FROM f_reviews
) AS fact_reviews
UNION ALL
SELECT 'bridge_order_category' AS table_name, count(*) AS rows FROM (
SELECT * FROM b_order_category
) AS bridge_order_category
UNION ALL
SELECT 'monthly_revenue' AS table_name, count(*) AS rows FROM (
SELECT purchase_month AS month, CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(freight) AS DECIMAL(22,2)) AS freight,
       count(DISTINCT order_id) AS order_count, count(*) AS item_count
FROM f_items WHERE status <> 'canceled'
GROUP BY purchase_month
) AS monthly_revenue
UNION ALL
SELECT 'revenue_by_category' AS table_name, count(*) AS rows FROM (
SELECT category, CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT order_id) AS order_count, count(*) AS item_count
FROM f_items_cat WHERE status <> 'canceled'
GROUP BY category
) AS revenue_by_category
UNION ALL
SELECT 'top_sellers' AS table_name, count(*) AS rows FROM (
SELECT CAST(row_number() OVER (ORDER BY t.revenue DESC, t.seller_id) AS INTEGER) AS rank,
       t.seller_id, s.state, t.revenue, t.order_count, t.item_count
FROM (SELECT seller_id, CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
             count(DISTINCT order_id) AS order_count, count(*) AS item_count
      FROM f_items WHERE status <> 'canceled' GROUP BY seller_id
      ORDER BY revenue DESC, seller_id LIMIT 10) AS t
LEFT JOIN d_seller AS s ON t.seller_id = s.seller_id
) AS top_sellers
UNION ALL
SELECT 'sales_by_state' AS table_name, count(*) AS rows FROM (
SELECT state, CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT person) AS customer_count,
       CAST(sum(price) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM (SELECT f.order_id, f.price, coalesce(c.state, 'unknown') AS state,
             coalesce(c.canonical_customer_id, f.customer_id) AS person
      FROM f_items AS f LEFT JOIN c_labels AS c ON f.customer_id = c.customer_id
      WHERE f.status <> 'canceled') AS t
GROUP BY state
) AS sales_by_state
UNION ALL
SELECT 'delivery_time_by_state' AS table_name, count(*) AS rows FROM (
SELECT coalesce(c.state, 'unknown') AS state, count(*) AS order_count,
       CAST(sum(f.delivery_seconds) AS DOUBLE) / (count(*) * 86400) AS avg_delivery_days
FROM f_orders AS f LEFT JOIN c_labels AS c ON f.customer_id = c.customer_id
WHERE f.delivery_seconds IS NOT NULL
GROUP BY coalesce(c.state, 'unknown')
) AS delivery_time_by_state
UNION ALL
SELECT 'payment_method_trends' AS table_name, count(*) AS rows FROM (
SELECT month, payment_type, payment_count, order_count, payment_value,
       CASE WHEN sum(payment_value) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(payment_value AS DOUBLE)
                 / CAST(sum(payment_value) OVER (PARTITION BY month) AS DOUBLE) END AS value_share,
       avg_installments
FROM (SELECT purchase_month AS month, payment_type, count(*) AS payment_count,
             count(DISTINCT order_id) AS order_count,
             CAST(sum(payment_value) AS DECIMAL(22,2)) AS payment_value,
             CAST(sum(installments) AS DOUBLE) / count(*) AS avg_installments
      FROM f_payments WHERE status <> 'canceled'
      GROUP BY purchase_month, payment_type) AS t
) AS payment_method_trends
UNION ALL
SELECT 'review_score_by_category' AS table_name, count(*) AS rows FROM (
SELECT b.category, count(*) AS review_count, CAST(sum(r.score) AS DOUBLE) / count(*) AS avg_score
FROM f_reviews AS r JOIN b_order_category AS b ON r.order_id = b.order_id
GROUP BY b.category
) AS review_score_by_category
