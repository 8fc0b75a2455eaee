SELECT 'shop_orders' AS table_name, concat_ws('|', order_id) AS key_value,
       CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM shop_orders GROUP BY ALL) AS r
GROUP BY 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'order_items' AS table_name, concat_ws('|', order_id, CAST(item_seq AS VARCHAR)) AS key_value,
       CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM order_items GROUP BY ALL) AS r
GROUP BY 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'order_payments' AS table_name, concat_ws('|', order_id, CAST(payment_seq AS VARCHAR)) AS key_value,
       CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM order_payments GROUP BY ALL) AS r
GROUP BY 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'order_reviews' AS table_name, concat_ws('|', order_id) AS key_value,
       CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM order_reviews GROUP BY ALL) AS r
GROUP BY 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'buyers' AS table_name, concat_ws('|', customer_id) AS key_value,
       CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM buyers GROUP BY ALL) AS r
GROUP BY 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'geolocation' AS table_name, concat_ws('|', zip_code, rtrim(rtrim(printf('%.10f', lat), '0'), '.'), rtrim(rtrim(printf('%.10f', lng), '0'), '.')) AS key_value,
       CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM geolocation GROUP BY ALL) AS r
GROUP BY 2 HAVING sum(n) >= 2
