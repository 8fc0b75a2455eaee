SELECT installments, count(*) AS payment_count,
       CAST(sum(payment_value) AS DECIMAL(22,2)) AS payment_value,
       CAST(sum(payment_value) AS DOUBLE) / count(*) AS avg_value
FROM f_payments WHERE payment_type = 'credit_card' AND status <> 'canceled'
GROUP BY installments
