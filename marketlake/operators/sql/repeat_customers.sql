SELECT person AS canonical_customer_id, count(*) AS order_count,
       min(purchased_at) AS first_purchase_at, max(purchased_at) AS last_purchase_at
FROM (SELECT o.order_id, o.purchased_at, coalesce(k.canonical_customer_id, o.customer_id) AS person
      FROM s_orders AS o LEFT JOIN s_canonical AS k ON o.customer_id = k.customer_id
      WHERE o.status <> 'canceled') AS t
GROUP BY person HAVING count(*) >= 2
