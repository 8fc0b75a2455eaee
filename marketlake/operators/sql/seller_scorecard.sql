SELECT p.seller_id, CAST(sum(p.revenue) AS DECIMAL(22,2)) AS revenue, count(*) AS order_count,
       count(*) FILTER (WHERE o.delivery_seconds IS NOT NULL) AS delivered_orders,
       count(*) FILTER (WHERE o.delivery_seconds IS NOT NULL
                        AND CAST(o.delivered_at AS DATE) > CAST(o.estimated_at AS DATE)) AS late_orders,
       count(r.score) AS review_count,
       CAST(sum(r.score) AS DOUBLE) / nullif(count(r.score), 0) AS avg_score
FROM (SELECT seller_id, order_id, sum(price) AS revenue FROM f_items
      WHERE status <> 'canceled' GROUP BY seller_id, order_id) AS p
LEFT JOIN f_orders AS o ON p.order_id = o.order_id
LEFT JOIN f_reviews AS r ON p.order_id = r.order_id
GROUP BY p.seller_id
