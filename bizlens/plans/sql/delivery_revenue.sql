WITH dl AS (SELECT DISTINCT order_id FROM runner_orders WHERE (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')))
SELECT CAST(COALESCE(SUM(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END), 0) AS BIGINT) AS income FROM pizza_orders JOIN dl USING (order_id)
