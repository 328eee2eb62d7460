SELECT CAST(month(start_date) AS INTEGER) AS month, CAST(COUNT(*) AS BIGINT) AS trials
FROM (SELECT DISTINCT * FROM subscriptions WHERE plan_id = 0) AS t GROUP BY 1
