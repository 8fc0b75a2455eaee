-- Silver rows and the star schema over the nine raw tables, as common table
-- expressions. Every reference query below is this prelude plus one SELECT.
WITH
s_orders AS (
  SELECT order_id, customer_id, lower(trim(status)) AS status, purchased_at, approved_at,
         shipped_at, delivered_at, estimated_at, updated_at,
         CASE WHEN lower(trim(status)) = 'delivered' AND delivered_at IS NULL THEN 'missing'
              WHEN delivered_at < purchased_at THEN 'backwards' END AS delivery_issue
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
        FROM (SELECT DISTINCT * FROM shop_orders) AS d) AS v
  WHERE rn = 1
),
s_items_checked AS (
  SELECT i.order_id, i.item_seq, i.product_id, i.seller_id, i.ship_limit_at,
         CAST(i.price AS DECIMAL(12,2)) AS price, CAST(i.freight AS DECIMAL(12,2)) AS freight,
         list_filter([CASE WHEN i.price IS NULL THEN 'price_null' END,
                      CASE WHEN i.price < 0 THEN 'price_negative' END,
                      CASE WHEN i.freight < 0 THEN 'freight_negative' END,
                      CASE WHEN o.order_id IS NULL THEN 'no_order' END],
                     lambda x: x IS NOT NULL) AS failed_rules
  FROM (SELECT DISTINCT order_id, item_seq, product_id, seller_id, ship_limit_at, price, freight
        FROM order_items) AS i
  LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) AS o ON i.order_id = o.order_id
),
s_items AS (
  SELECT order_id, item_seq, product_id, seller_id, ship_limit_at, price, freight
  FROM s_items_checked WHERE len(failed_rules) = 0
),
s_payments AS (
  SELECT DISTINCT order_id, payment_seq, payment_type, installments,
         CAST(payment_value AS DECIMAL(12,2)) AS payment_value
  FROM order_payments
),
s_reviews AS (
  SELECT order_id, review_id, score, has_comment, created_at, answered_at
  FROM (SELECT *,
               coalesce(comment IS NOT NULL
                        AND regexp_replace(comment, '^\s+|\s+$', '', 'g') <> '', false)
                 AS has_comment,
               row_number() OVER (PARTITION BY order_id
                                  ORDER BY answered_at DESC NULLS LAST,
                                           created_at DESC NULLS LAST, review_id DESC) AS rn
        FROM order_reviews WHERE score BETWEEN 1 AND 5) AS r
  WHERE rn = 1
),
std_buyers AS (
  SELECT customer_id, customer_entity_id,
         CASE WHEN trim(zip_code) = '' THEN NULL
              WHEN regexp_full_match(trim(zip_code), '[0-9]{1,4}') THEN lpad(trim(zip_code), 5, '0')
              ELSE trim(zip_code) END AS zip_code,
         nullif(strip_accents(lower(trim(regexp_replace(city, '\s+', ' ', 'g')))), '') AS city,
         nullif(upper(trim(state)), '') AS state
  FROM buyers
),
s_buyers AS (
  SELECT DISTINCT ON (customer_id) customer_id, customer_entity_id, zip_code, city, state
  FROM std_buyers
  ORDER BY customer_id, customer_entity_id NULLS LAST, zip_code NULLS FIRST, city NULLS FIRST,
           state NULLS FIRST
),
s_canonical AS (
  SELECT b.customer_id, b.customer_entity_id,
         coalesce(c.canon, b.customer_id) AS canonical_customer_id
  FROM (SELECT customer_id, min(customer_entity_id) AS customer_entity_id
        FROM buyers GROUP BY customer_id) AS b
  LEFT JOIN (SELECT customer_entity_id, min(customer_id) AS canon FROM buyers
             WHERE customer_entity_id IS NOT NULL GROUP BY customer_entity_id) AS c
    ON b.customer_entity_id = c.customer_entity_id
),
std_sellers AS (
  SELECT seller_id,
         CASE WHEN trim(zip_code) = '' THEN NULL
              WHEN regexp_full_match(trim(zip_code), '[0-9]{1,4}') THEN lpad(trim(zip_code), 5, '0')
              ELSE trim(zip_code) END AS zip_code,
         nullif(strip_accents(lower(trim(regexp_replace(city, '\s+', ' ', 'g')))), '') AS city,
         nullif(upper(trim(state)), '') AS state
  FROM sellers
),
s_sellers AS (
  SELECT DISTINCT ON (seller_id) seller_id, zip_code, city, state
  FROM std_sellers
  ORDER BY seller_id, zip_code NULLS FIRST, city NULLS FIRST, state NULLS FIRST
),
s_centroids AS (
  SELECT zip_code, avg(lat) AS lat, avg(lng) AS lng, count(*) AS point_count
  FROM (SELECT DISTINCT
               CASE WHEN trim(zip_code) = '' THEN NULL
                    WHEN regexp_full_match(trim(zip_code), '[0-9]{1,4}') THEN lpad(trim(zip_code), 5, '0')
                    ELSE trim(zip_code) END AS zip_code, lat, lng
        FROM geolocation
        WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180) AS p
  WHERE zip_code IS NOT NULL
  GROUP BY zip_code
),
s_products AS (
  SELECT DISTINCT ON (product_id) *
  FROM products
  ORDER BY product_id, category_pt NULLS FIRST, name_length NULLS FIRST,
           description_length NULLS FIRST, photo_count NULLS FIRST, weight_g NULLS FIRST,
           length_cm NULLS FIRST, height_cm NULLS FIRST, width_cm NULLS FIRST
),
s_translated AS (
  SELECT p.product_id, p.category_pt, coalesce(n.category_en, p.category_pt, 'unknown') AS category
  FROM s_products AS p
  LEFT JOIN (SELECT category_pt, min(category_en) AS category_en FROM category_names
             GROUP BY category_pt) AS n ON p.category_pt = n.category_pt
),
d_customer AS (
  SELECT b.customer_id, k.canonical_customer_id, b.zip_code, b.city, b.state, c.lat, c.lng
  FROM s_buyers AS b
  LEFT JOIN s_centroids AS c ON b.zip_code = c.zip_code
  LEFT JOIN s_canonical AS k ON b.customer_id = k.customer_id
),
d_seller AS (
  SELECT s.seller_id, s.zip_code, s.city, s.state, c.lat, c.lng
  FROM s_sellers AS s LEFT JOIN s_centroids AS c ON s.zip_code = c.zip_code
),
d_product AS (
  SELECT p.product_id, t.category, t.category_pt, p.weight_g, p.length_cm, p.height_cm, p.width_cm
  FROM s_products AS p LEFT JOIN s_translated AS t ON p.product_id = t.product_id
),
o_context AS (
  SELECT order_id, customer_id, status, CAST(purchased_at AS DATE) AS purchase_date,
         CAST(date_trunc('month', purchased_at) AS DATE) AS purchase_month
  FROM s_orders
),
f_items AS (
  SELECT i.order_id, i.item_seq, i.product_id, i.seller_id, i.price, i.freight,
         o.customer_id, o.status, o.purchase_date, o.purchase_month
  FROM s_items AS i JOIN o_context AS o ON i.order_id = o.order_id
),
f_rollup AS (
  SELECT o.order_id,
         coalesce(i.item_count, 0) AS item_count,
         CAST(coalesce(i.revenue, 0) AS DECIMAL(22,2)) AS revenue,
         CAST(coalesce(i.freight, 0) AS DECIMAL(22,2)) AS freight,
         coalesce(p.payment_count, 0) AS payment_count,
         CAST(coalesce(p.paid, 0) AS DECIMAL(22,2)) AS paid
  FROM s_orders AS o
  LEFT JOIN (SELECT order_id, count(*) AS item_count, sum(price) AS revenue, sum(freight) AS freight
             FROM s_items GROUP BY order_id) AS i ON o.order_id = i.order_id
  LEFT JOIN (SELECT order_id, count(*) AS payment_count, sum(payment_value) AS paid
             FROM s_payments WHERE payment_value >= 0 GROUP BY order_id) AS p
    ON o.order_id = p.order_id
),
f_orders AS (
  SELECT o.order_id, o.customer_id, o.status, CAST(o.purchased_at AS DATE) AS purchase_date,
         CAST(date_trunc('month', o.purchased_at) AS DATE) AS purchase_month,
         o.purchased_at, o.delivered_at, o.estimated_at,
         CASE WHEN o.status = 'delivered' AND o.delivered_at >= o.purchased_at
              THEN date_diff('second', o.purchased_at, o.delivered_at) END AS delivery_seconds,
         r.item_count, r.revenue, r.freight, r.payment_count, r.paid
  FROM s_orders AS o JOIN f_rollup AS r ON o.order_id = r.order_id
),
f_payments AS (
  SELECT p.order_id, p.payment_seq, p.payment_type, p.installments, p.payment_value,
         o.customer_id, o.status, o.purchase_date, o.purchase_month
  FROM s_payments AS p JOIN o_context AS o ON p.order_id = o.order_id
  WHERE p.payment_value >= 0
),
f_reviews AS (
  SELECT r.order_id, r.review_id, r.score, r.has_comment, r.answered_at,
         o.customer_id, o.status, o.purchase_date, o.purchase_month
  FROM s_reviews AS r JOIN o_context AS o ON r.order_id = o.order_id
),
f_items_cat AS (
  SELECT f.*, coalesce(d.category, 'unknown') AS category
  FROM f_items AS f LEFT JOIN d_product AS d ON f.product_id = d.product_id
),
b_order_category AS (
  SELECT DISTINCT order_id, category FROM f_items_cat
),
c_labels AS (
  SELECT customer_id, state, canonical_customer_id FROM d_customer
),
star_items AS (
  SELECT f.order_id, f.item_seq, f.purchase_month, f.price, f.category,
         coalesce(s.state, 'unknown') AS seller_state,
         coalesce(c.state, 'unknown') AS customer_state,
         coalesce(c.canonical_customer_id, f.customer_id) AS canonical_customer_id
  FROM f_items_cat AS f
  LEFT JOIN d_seller AS s ON f.seller_id = s.seller_id
  LEFT JOIN d_customer AS c ON f.customer_id = c.customer_id
)
