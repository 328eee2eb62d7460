SELECT order_id, customer_id, pizza_id,
       CASE WHEN (exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null')) THEN NULL ELSE exclusions END AS exclusions,
       CASE WHEN (extras IS NULL OR lower(trim(extras)) IN ('', 'null')) THEN NULL ELSE extras END AS extras,
       order_time
FROM pizza_orders
