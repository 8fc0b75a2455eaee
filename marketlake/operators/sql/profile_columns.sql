SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) - count(order_id) AS nulls, count(DISTINCT order_id) AS distinct_values,
       min(order_id) AS min_value, max(order_id) AS max_value
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
       count(*) - count(customer_id) AS nulls, count(DISTINCT customer_id) AS distinct_values,
       min(customer_id) AS min_value, max(customer_id) AS max_value
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'status' AS column_name, count(*) AS rows,
       count(*) - count(status) AS nulls, count(DISTINCT status) AS distinct_values,
       min(status) AS min_value, max(status) AS max_value
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'purchased_at' AS column_name, count(*) AS rows,
       count(*) - count(purchased_at) AS nulls, count(DISTINCT purchased_at) AS distinct_values,
       strftime(min(purchased_at), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(purchased_at), '%Y-%m-%d %H:%M:%S') AS max_value
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'approved_at' AS column_name, count(*) AS rows,
       count(*) - count(approved_at) AS nulls, count(DISTINCT approved_at) AS distinct_values,
       strftime(min(approved_at), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(approved_at), '%Y-%m-%d %H:%M:%S') AS max_value
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'shipped_at' AS column_name, count(*) AS rows,
       count(*) - count(shipped_at) AS nulls, count(DISTINCT shipped_at) AS distinct_values,
       strftime(min(shipped_at), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(shipped_at), '%Y-%m-%d %H:%M:%S') AS max_value
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'delivered_at' AS column_name, count(*) AS rows,
       count(*) - count(delivered_at) AS nulls, count(DISTINCT delivered_at) AS distinct_values,
       strftime(min(delivered_at), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(delivered_at), '%Y-%m-%d %H:%M:%S') AS max_value
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'estimated_at' AS column_name, count(*) AS rows,
       count(*) - count(estimated_at) AS nulls, count(DISTINCT estimated_at) AS distinct_values,
       strftime(min(estimated_at), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(estimated_at), '%Y-%m-%d %H:%M:%S') AS max_value
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'updated_at' AS column_name, count(*) AS rows,
       count(*) - count(updated_at) AS nulls, count(DISTINCT updated_at) AS distinct_values,
       strftime(min(updated_at), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(updated_at), '%Y-%m-%d %H:%M:%S') AS max_value
FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) - count(order_id) AS nulls, count(DISTINCT order_id) AS distinct_values,
       min(order_id) AS min_value, max(order_id) AS max_value
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'item_seq' AS column_name, count(*) AS rows,
       count(*) - count(item_seq) AS nulls, count(DISTINCT item_seq) AS distinct_values,
       CAST(min(item_seq) AS VARCHAR) AS min_value, CAST(max(item_seq) AS VARCHAR) AS max_value
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) AS rows,
       count(*) - count(product_id) AS nulls, count(DISTINCT product_id) AS distinct_values,
       min(product_id) AS min_value, max(product_id) AS max_value
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) AS rows,
       count(*) - count(seller_id) AS nulls, count(DISTINCT seller_id) AS distinct_values,
       min(seller_id) AS min_value, max(seller_id) AS max_value
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'ship_limit_at' AS column_name, count(*) AS rows,
       count(*) - count(ship_limit_at) AS nulls, count(DISTINCT ship_limit_at) AS distinct_values,
       strftime(min(ship_limit_at), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(ship_limit_at), '%Y-%m-%d %H:%M:%S') AS max_value
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) AS rows,
       count(*) - count(price) AS nulls, count(DISTINCT price) AS distinct_values,
       rtrim(rtrim(printf('%.10f', min(price)), '0'), '.') AS min_value, rtrim(rtrim(printf('%.10f', max(price)), '0'), '.') AS max_value
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight' AS column_name, count(*) AS rows,
       count(*) - count(freight) AS nulls, count(DISTINCT freight) AS distinct_values,
       rtrim(rtrim(printf('%.10f', min(freight)), '0'), '.') AS min_value, rtrim(rtrim(printf('%.10f', max(freight)), '0'), '.') AS max_value
FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) - count(order_id) AS nulls, count(DISTINCT order_id) AS distinct_values,
       min(order_id) AS min_value, max(order_id) AS max_value
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_seq' AS column_name, count(*) AS rows,
       count(*) - count(payment_seq) AS nulls, count(DISTINCT payment_seq) AS distinct_values,
       CAST(min(payment_seq) AS VARCHAR) AS min_value, CAST(max(payment_seq) AS VARCHAR) AS max_value
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(*) AS rows,
       count(*) - count(payment_type) AS nulls, count(DISTINCT payment_type) AS distinct_values,
       min(payment_type) AS min_value, max(payment_type) AS max_value
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'installments' AS column_name, count(*) AS rows,
       count(*) - count(installments) AS nulls, count(DISTINCT installments) AS distinct_values,
       CAST(min(installments) AS VARCHAR) AS min_value, CAST(max(installments) AS VARCHAR) AS max_value
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) AS rows,
       count(*) - count(payment_value) AS nulls, count(DISTINCT payment_value) AS distinct_values,
       rtrim(rtrim(printf('%.10f', min(payment_value)), '0'), '.') AS min_value, rtrim(rtrim(printf('%.10f', max(payment_value)), '0'), '.') AS max_value
FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count(*) AS rows,
       count(*) - count(review_id) AS nulls, count(DISTINCT review_id) AS distinct_values,
       min(review_id) AS min_value, max(review_id) AS max_value
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) - count(order_id) AS nulls, count(DISTINCT order_id) AS distinct_values,
       min(order_id) AS min_value, max(order_id) AS max_value
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'score' AS column_name, count(*) AS rows,
       count(*) - count(score) AS nulls, count(DISTINCT score) AS distinct_values,
       CAST(min(score) AS VARCHAR) AS min_value, CAST(max(score) AS VARCHAR) AS max_value
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'title' AS column_name, count(*) AS rows,
       count(*) - count(title) AS nulls, count(DISTINCT title) AS distinct_values,
       min(title) AS min_value, max(title) AS max_value
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'comment' AS column_name, count(*) AS rows,
       count(*) - count(comment) AS nulls, count(DISTINCT comment) AS distinct_values,
       min(comment) AS min_value, max(comment) AS max_value
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'created_at' AS column_name, count(*) AS rows,
       count(*) - count(created_at) AS nulls, count(DISTINCT created_at) AS distinct_values,
       strftime(min(created_at), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(created_at), '%Y-%m-%d %H:%M:%S') AS max_value
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'answered_at' AS column_name, count(*) AS rows,
       count(*) - count(answered_at) AS nulls, count(DISTINCT answered_at) AS distinct_values,
       strftime(min(answered_at), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(answered_at), '%Y-%m-%d %H:%M:%S') AS max_value
FROM order_reviews
UNION ALL
SELECT 'buyers' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
       count(*) - count(customer_id) AS nulls, count(DISTINCT customer_id) AS distinct_values,
       min(customer_id) AS min_value, max(customer_id) AS max_value
FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'customer_entity_id' AS column_name, count(*) AS rows,
       count(*) - count(customer_entity_id) AS nulls, count(DISTINCT customer_entity_id) AS distinct_values,
       min(customer_entity_id) AS min_value, max(customer_entity_id) AS max_value
FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'zip_code' AS column_name, count(*) AS rows,
       count(*) - count(zip_code) AS nulls, count(DISTINCT zip_code) AS distinct_values,
       min(zip_code) AS min_value, max(zip_code) AS max_value
FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'city' AS column_name, count(*) AS rows,
       count(*) - count(city) AS nulls, count(DISTINCT city) AS distinct_values,
       min(city) AS min_value, max(city) AS max_value
FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'state' AS column_name, count(*) AS rows,
       count(*) - count(state) AS nulls, count(DISTINCT state) AS distinct_values,
       min(state) AS min_value, max(state) AS max_value
FROM buyers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) AS rows,
       count(*) - count(seller_id) AS nulls, count(DISTINCT seller_id) AS distinct_values,
       min(seller_id) AS min_value, max(seller_id) AS max_value
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'zip_code' AS column_name, count(*) AS rows,
       count(*) - count(zip_code) AS nulls, count(DISTINCT zip_code) AS distinct_values,
       min(zip_code) AS min_value, max(zip_code) AS max_value
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'city' AS column_name, count(*) AS rows,
       count(*) - count(city) AS nulls, count(DISTINCT city) AS distinct_values,
       min(city) AS min_value, max(city) AS max_value
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'state' AS column_name, count(*) AS rows,
       count(*) - count(state) AS nulls, count(DISTINCT state) AS distinct_values,
       min(state) AS min_value, max(state) AS max_value
FROM sellers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS rows,
       count(*) - count(product_id) AS nulls, count(DISTINCT product_id) AS distinct_values,
       min(product_id) AS min_value, max(product_id) AS max_value
FROM products
UNION ALL
SELECT 'products' AS table_name, 'category_pt' AS column_name, count(*) AS rows,
       count(*) - count(category_pt) AS nulls, count(DISTINCT category_pt) AS distinct_values,
       min(category_pt) AS min_value, max(category_pt) AS max_value
FROM products
UNION ALL
SELECT 'products' AS table_name, 'name_length' AS column_name, count(*) AS rows,
       count(*) - count(name_length) AS nulls, count(DISTINCT name_length) AS distinct_values,
       CAST(min(name_length) AS VARCHAR) AS min_value, CAST(max(name_length) AS VARCHAR) AS max_value
FROM products
UNION ALL
SELECT 'products' AS table_name, 'description_length' AS column_name, count(*) AS rows,
       count(*) - count(description_length) AS nulls, count(DISTINCT description_length) AS distinct_values,
       CAST(min(description_length) AS VARCHAR) AS min_value, CAST(max(description_length) AS VARCHAR) AS max_value
FROM products
UNION ALL
SELECT 'products' AS table_name, 'photo_count' AS column_name, count(*) AS rows,
       count(*) - count(photo_count) AS nulls, count(DISTINCT photo_count) AS distinct_values,
       CAST(min(photo_count) AS VARCHAR) AS min_value, CAST(max(photo_count) AS VARCHAR) AS max_value
FROM products
UNION ALL
SELECT 'products' AS table_name, 'weight_g' AS column_name, count(*) AS rows,
       count(*) - count(weight_g) AS nulls, count(DISTINCT weight_g) AS distinct_values,
       CAST(min(weight_g) AS VARCHAR) AS min_value, CAST(max(weight_g) AS VARCHAR) AS max_value
FROM products
UNION ALL
SELECT 'products' AS table_name, 'length_cm' AS column_name, count(*) AS rows,
       count(*) - count(length_cm) AS nulls, count(DISTINCT length_cm) AS distinct_values,
       CAST(min(length_cm) AS VARCHAR) AS min_value, CAST(max(length_cm) AS VARCHAR) AS max_value
FROM products
UNION ALL
SELECT 'products' AS table_name, 'height_cm' AS column_name, count(*) AS rows,
       count(*) - count(height_cm) AS nulls, count(DISTINCT height_cm) AS distinct_values,
       CAST(min(height_cm) AS VARCHAR) AS min_value, CAST(max(height_cm) AS VARCHAR) AS max_value
FROM products
UNION ALL
SELECT 'products' AS table_name, 'width_cm' AS column_name, count(*) AS rows,
       count(*) - count(width_cm) AS nulls, count(DISTINCT width_cm) AS distinct_values,
       CAST(min(width_cm) AS VARCHAR) AS min_value, CAST(max(width_cm) AS VARCHAR) AS max_value
FROM products
UNION ALL
SELECT 'geolocation' AS table_name, 'zip_code' AS column_name, count(*) AS rows,
       count(*) - count(zip_code) AS nulls, count(DISTINCT zip_code) AS distinct_values,
       min(zip_code) AS min_value, max(zip_code) AS max_value
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'lat' AS column_name, count(*) AS rows,
       count(*) - count(lat) AS nulls, count(DISTINCT lat) AS distinct_values,
       rtrim(rtrim(printf('%.10f', min(lat)), '0'), '.') AS min_value, rtrim(rtrim(printf('%.10f', max(lat)), '0'), '.') AS max_value
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'lng' AS column_name, count(*) AS rows,
       count(*) - count(lng) AS nulls, count(DISTINCT lng) AS distinct_values,
       rtrim(rtrim(printf('%.10f', min(lng)), '0'), '.') AS min_value, rtrim(rtrim(printf('%.10f', max(lng)), '0'), '.') AS max_value
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'city' AS column_name, count(*) AS rows,
       count(*) - count(city) AS nulls, count(DISTINCT city) AS distinct_values,
       min(city) AS min_value, max(city) AS max_value
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'state' AS column_name, count(*) AS rows,
       count(*) - count(state) AS nulls, count(DISTINCT state) AS distinct_values,
       min(state) AS min_value, max(state) AS max_value
FROM geolocation
UNION ALL
SELECT 'category_names' AS table_name, 'category_pt' AS column_name, count(*) AS rows,
       count(*) - count(category_pt) AS nulls, count(DISTINCT category_pt) AS distinct_values,
       min(category_pt) AS min_value, max(category_pt) AS max_value
FROM category_names
UNION ALL
SELECT 'category_names' AS table_name, 'category_en' AS column_name, count(*) AS rows,
       count(*) - count(category_en) AS nulls, count(DISTINCT category_en) AS distinct_values,
       min(category_en) AS min_value, max(category_en) AS max_value
FROM category_names
