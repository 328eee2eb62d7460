SELECT order_id, runner_id, pickup_time, distance, duration, cancellation FROM runner_orders
