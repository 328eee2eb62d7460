SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, CAST(COUNT(*) AS BIGINT) AS trials
FROM (SELECT DISTINCT * FROM subscriptions WHERE plan_id = 0) AS t GROUP BY 1
