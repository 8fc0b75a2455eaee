SELECT month, score, count(*) AS review_count, count(secs) AS timed_count,
       CAST(sum(secs) AS DOUBLE) / (count(secs) * 3600) AS avg_response_hours,
       CAST(count(*) FILTER (WHERE secs <= 86400) AS DOUBLE) / nullif(count(secs), 0)
         AS within_1_day_share,
       CAST(count(*) FILTER (WHERE secs <= 3 * 86400) AS DOUBLE) / nullif(count(secs), 0)
         AS within_3_days_share
FROM (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, score,
             CASE WHEN answered_at >= created_at
                  THEN date_diff('second', created_at, answered_at) END AS secs
      FROM s_reviews) AS r
GROUP BY month, score
