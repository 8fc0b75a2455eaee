SELECT s.seller_state, s.customer_state, count(*) AS item_count,
       CAST(sum(f.freight) AS DECIMAL(22,2)) AS freight_total,
       CAST(sum(f.freight) AS DOUBLE) / count(*) AS avg_freight,
       count(*) FILTER (WHERE f.freight = 0) AS free_items
FROM star_items AS s
JOIN f_items AS f ON s.order_id = f.order_id AND s.item_seq = f.item_seq
WHERE f.status <> 'canceled'
GROUP BY s.seller_state, s.customer_state
