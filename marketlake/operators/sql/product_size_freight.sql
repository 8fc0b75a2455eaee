SELECT s.seller_state, s.customer_state, count(*) AS item_count,
       CAST(sum(f.freight) AS DECIMAL(22,2)) AS freight_total,
       count(*) FILTER (WHERE d.weight_g > 0) AS weighed_items,
       CAST(sum(f.freight) FILTER (WHERE d.weight_g > 0) AS DOUBLE) * 1000
         / nullif(sum(d.weight_g) FILTER (WHERE d.weight_g > 0), 0) AS freight_per_kg,
       count(*) FILTER (WHERE d.length_cm > 0 AND d.height_cm > 0 AND d.width_cm > 0)
         AS measured_items,
       CAST(sum(f.freight) FILTER (WHERE d.length_cm > 0 AND d.height_cm > 0 AND d.width_cm > 0)
            AS DOUBLE) * 1000
         / nullif(sum(CAST(d.length_cm AS BIGINT) * d.height_cm * d.width_cm)
                    FILTER (WHERE d.length_cm > 0 AND d.height_cm > 0 AND d.width_cm > 0), 0)
         AS freight_per_litre
FROM star_items AS s
JOIN f_items AS f ON s.order_id = f.order_id AND s.item_seq = f.item_seq
LEFT JOIN d_product AS d ON f.product_id = d.product_id
WHERE f.status <> 'canceled'
GROUP BY s.seller_state, s.customer_state
