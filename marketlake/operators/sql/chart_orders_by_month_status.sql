SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, status, count(*) AS order_count
FROM s_orders GROUP BY 1, 2 ORDER BY 1, 2
