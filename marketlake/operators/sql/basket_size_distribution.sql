SELECT item_count, count(*) AS order_count, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_order_value
FROM f_orders WHERE status <> 'canceled' AND item_count >= 1
GROUP BY item_count
