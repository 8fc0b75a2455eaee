SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, count(*) AS orders,
       CAST(sum(date_diff('second', purchased_at, approved_at))
            FILTER (WHERE approved_at >= purchased_at) AS DOUBLE)
         / (count(*) FILTER (WHERE approved_at >= purchased_at) * 3600) AS approve_hours,
       CAST(sum(date_diff('second', approved_at, shipped_at))
            FILTER (WHERE shipped_at >= approved_at) AS DOUBLE)
         / (count(*) FILTER (WHERE shipped_at >= approved_at) * 3600) AS carrier_hours,
       CAST(sum(date_diff('second', shipped_at, delivered_at))
            FILTER (WHERE delivered_at >= shipped_at) AS DOUBLE)
         / (count(*) FILTER (WHERE delivered_at >= shipped_at) * 3600) AS delivery_hours
FROM s_orders GROUP BY 1
