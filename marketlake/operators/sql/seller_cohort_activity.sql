SELECT a.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(a.cohort_month) * 12 + month(a.cohort_month))
            AS INTEGER) AS months_since,
       count(*) AS active_sellers, any_value(z.cohort_size) AS cohort_size
FROM (SELECT s.seller_id, s.month, c.cohort_month
      FROM (SELECT DISTINCT seller_id, purchase_month AS month FROM f_items
            WHERE status <> 'canceled') AS s
      JOIN (SELECT seller_id, min(purchase_month) AS cohort_month FROM f_items
            WHERE status <> 'canceled' GROUP BY seller_id) AS c ON s.seller_id = c.seller_id) AS a
JOIN (SELECT cohort_month, count(*) AS cohort_size
      FROM (SELECT seller_id, min(purchase_month) AS cohort_month FROM f_items
            WHERE status <> 'canceled' GROUP BY seller_id) AS k
      GROUP BY cohort_month) AS z ON a.cohort_month = z.cohort_month
GROUP BY a.cohort_month, months_since
