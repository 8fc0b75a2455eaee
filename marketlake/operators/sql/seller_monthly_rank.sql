SELECT month, CAST(rank AS INTEGER) AS rank, seller_id, revenue, item_count
FROM (SELECT purchase_month AS month, seller_id, CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
             count(*) AS item_count,
             row_number() OVER (PARTITION BY purchase_month
                                ORDER BY sum(price) DESC, seller_id) AS rank
      FROM f_items WHERE status <> 'canceled'
      GROUP BY purchase_month, seller_id) AS t
WHERE rank <= 5
