WITH dl AS (SELECT DISTINCT order_id FROM runner_orders WHERE (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')))
SELECT customer_id,
       CAST(COUNT(*) FILTER (WHERE (exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null')) AND (extras IS NULL OR lower(trim(extras)) IN ('', 'null'))) AS BIGINT) AS unchanged,
       CAST(COUNT(*) FILTER (WHERE NOT ((exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null')) AND (extras IS NULL OR lower(trim(extras)) IN ('', 'null')))) AS BIGINT) AS changed
FROM pizza_orders JOIN dl USING (order_id) GROUP BY customer_id
