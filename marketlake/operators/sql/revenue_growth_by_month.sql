SELECT m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(m.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth,
       CAST(sum(m.revenue) OVER (ORDER BY m.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(22,2)) AS running_revenue
FROM (SELECT purchase_month AS month, CAST(sum(price) AS DECIMAL(22,2)) AS revenue
      FROM f_items WHERE status <> 'canceled' GROUP BY purchase_month) AS m
LEFT JOIN (SELECT purchase_month AS month, CAST(sum(price) AS DECIMAL(22,2)) AS revenue
           FROM f_items WHERE status <> 'canceled' GROUP BY purchase_month) AS p
  ON p.month = m.month - INTERVAL 1 MONTH
