SELECT category, purchase_month AS month, CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
       count(*) AS item_count
FROM f_items_cat WHERE status <> 'canceled'
GROUP BY ROLLUP (category, purchase_month)
