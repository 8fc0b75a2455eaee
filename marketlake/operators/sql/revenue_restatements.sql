SELECT report_date, month, order_count, revenue,
       CAST(revenue - CASE WHEN lag(report_date) OVER earlier = report_date - INTERVAL 1 MONTH
                           THEN lag(revenue) OVER earlier END AS DECIMAL(22,2)) AS change
FROM (SELECT k.report_date, CAST(date_trunc('month', k.purchased_at) AS DATE) AS month,
             count(CASE WHEN lower(trim(k.status)) <> 'canceled' THEN i.order_id END) AS order_count,
             CAST(coalesce(sum(CASE WHEN lower(trim(k.status)) <> 'canceled' THEN i.revenue END), 0)
                  AS DECIMAL(22,2)) AS revenue
      FROM (SELECT d.report_date, o.order_id, arg_max(o.status, o.updated_at) AS status,
                   arg_max(o.purchased_at, o.updated_at) AS purchased_at
            FROM (SELECT CAST(unnest(generate_series(date_trunc('month', min(updated_at)) + INTERVAL 1 MONTH,
                                                     date_trunc('month', max(updated_at)) + INTERVAL 1 MONTH,
                                                     INTERVAL 1 MONTH)) AS DATE) AS report_date
                  FROM shop_orders) AS d
            JOIN shop_orders AS o ON o.updated_at < d.report_date
            GROUP BY 1, 2) AS k
      LEFT JOIN (SELECT order_id, sum(price) AS revenue FROM f_items GROUP BY order_id) AS i
             ON k.order_id = i.order_id
      GROUP BY 1, 2) AS stood
WINDOW earlier AS (PARTITION BY month ORDER BY report_date)
