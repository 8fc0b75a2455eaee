SELECT coalesce(c.state, 'unknown') AS state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE CAST(f.delivered_at AS DATE) > CAST(f.estimated_at AS DATE)) AS late_orders,
       CAST(count(*) FILTER (WHERE CAST(f.delivered_at AS DATE) > CAST(f.estimated_at AS DATE)) AS DOUBLE)
         / count(*) AS late_share
FROM f_orders AS f LEFT JOIN c_labels AS c ON f.customer_id = c.customer_id
WHERE f.delivery_seconds IS NOT NULL
GROUP BY coalesce(c.state, 'unknown')
