SELECT bucket, count(*) AS review_count, CAST(sum(score) AS DOUBLE) / count(*) AS avg_score,
       CAST(count(*) FILTER (WHERE score <= 2) AS DOUBLE) / count(*) AS low_share
FROM (SELECT r.score,
             CASE WHEN d < 0 THEN 'early' WHEN d = 0 THEN 'on_time'
                  WHEN d <= 7 THEN '1_7' ELSE '8_plus' END AS bucket
      FROM f_reviews AS r
      JOIN (SELECT order_id, date_diff('day', CAST(estimated_at AS DATE),
                                      CAST(delivered_at AS DATE)) AS d
            FROM f_orders WHERE delivery_seconds IS NOT NULL) AS o
        ON r.order_id = o.order_id) AS t
GROUP BY bucket
