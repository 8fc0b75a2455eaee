SELECT a.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(a.cohort_month) * 12 + month(a.cohort_month))
            AS INTEGER) AS months_since,
       count(DISTINCT a.person) AS active_people, max(z.cohort_size) AS cohort_size
FROM (SELECT p.person, p.month, min(p.month) OVER (PARTITION BY p.person) AS cohort_month
      FROM (SELECT DISTINCT coalesce(k.canonical_customer_id, o.customer_id) AS person,
                   CAST(date_trunc('month', o.purchased_at) AS DATE) AS month
            FROM s_orders AS o LEFT JOIN s_canonical AS k ON o.customer_id = k.customer_id
            WHERE o.status <> 'canceled') AS p) AS a
JOIN (SELECT cohort_month, count(*) AS cohort_size
      FROM (SELECT person, min(month) AS cohort_month
            FROM (SELECT DISTINCT coalesce(k.canonical_customer_id, o.customer_id) AS person,
                         CAST(date_trunc('month', o.purchased_at) AS DATE) AS month
                  FROM s_orders AS o LEFT JOIN s_canonical AS k ON o.customer_id = k.customer_id
                  WHERE o.status <> 'canceled') AS q
            GROUP BY person) AS c
      GROUP BY cohort_month) AS z ON a.cohort_month = z.cohort_month
GROUP BY 1, 2
