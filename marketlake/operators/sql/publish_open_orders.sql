, outcomes AS (
  SELECT o.order_id, coalesce(c.canonical_customer_id, o.customer_id) AS person,
         CASE WHEN regexp_full_match(b.zip_code, '[0-9]{5}') THEN left(b.zip_code, 3) END AS zip_area,
         b.state, strftime(o.purchased_at, '%Y-%m') AS month, strftime(o.purchased_at, '%Y') AS year,
         CAST(o.delivery_seconds // 86400 AS INT) AS delivery_days, CAST(r.score AS INT) AS score
  FROM f_orders AS o
  LEFT JOIN d_customer AS b ON b.customer_id = o.customer_id
  LEFT JOIN s_canonical AS c ON c.customer_id = o.customer_id
  LEFT JOIN f_reviews AS r ON r.order_id = o.order_id
), by_area AS (
  SELECT *, zip_area IS NOT NULL AND count(DISTINCT person) OVER (PARTITION BY zip_area, month) >= 10 AS open
  FROM outcomes
), by_state AS (
  SELECT * EXCLUDE (open), state IS NOT NULL AND count(DISTINCT person) OVER (PARTITION BY state, month) >= 10 AS open
  FROM by_area WHERE NOT open
), by_year AS (
  SELECT * EXCLUDE (open), state IS NOT NULL AND count(DISTINCT person) OVER (PARTITION BY state, year) >= 10 AS open
  FROM by_state WHERE NOT open
), anywhere AS (
  SELECT * EXCLUDE (open), count(DISTINCT person) OVER (PARTITION BY year) >= 10 AS open
  FROM by_year WHERE NOT open
)
SELECT zip_area AS place, month AS period, delivery_days, score FROM by_area WHERE open
UNION ALL SELECT state, month, delivery_days, score FROM by_state WHERE open
UNION ALL SELECT state, year, delivery_days, score FROM by_year WHERE open
UNION ALL SELECT NULL, year, delivery_days, score FROM anywhere WHERE open
