WITH items AS (
  SELECT order_id,
         CAST(ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY pizza_id, ex, xt, customer_id, order_time) AS INTEGER) AS item_seq,
         customer_id, pizza_id, ex AS exclusions, xt AS extras, order_time
  FROM (SELECT *, CASE WHEN (exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null')) THEN []::INTEGER[] ELSE list_filter(list_transform(string_split(exclusions, ','), lambda p: CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS INTEGER) END), lambda v: v IS NOT NULL) END AS ex, CASE WHEN (extras IS NULL OR lower(trim(extras)) IN ('', 'null')) THEN []::INTEGER[] ELSE list_filter(list_transform(string_split(extras, ','), lambda p: CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS INTEGER) END), lambda v: v IS NOT NULL) END AS xt FROM pizza_orders) AS p
),
ex AS (
  SELECT order_id, item_seq, string_agg(t.topping_name, ', ' ORDER BY pos) AS names
  FROM (SELECT order_id, item_seq, unnest(exclusions) AS tid, generate_subscripts(exclusions, 1) AS pos FROM items) AS u
  JOIN pizza_toppings t ON t.topping_id = u.tid GROUP BY 1, 2
),
xt AS (
  SELECT order_id, item_seq, string_agg(t.topping_name, ', ' ORDER BY pos) AS names
  FROM (SELECT order_id, item_seq, unnest(extras) AS tid, generate_subscripts(extras, 1) AS pos FROM items) AS u
  JOIN pizza_toppings t ON t.topping_id = u.tid GROUP BY 1, 2
)
SELECT i.order_id, i.item_seq,
       r.pizza_name || COALESCE(' - Exclude ' || ex.names, '') || COALESCE(' - Extra ' || xt.names, '') AS label
FROM items i JOIN pizza_recipes r ON r.pizza_id = i.pizza_id
LEFT JOIN ex ON ex.order_id = i.order_id AND ex.item_seq = i.item_seq
LEFT JOIN xt ON xt.order_id = i.order_id AND xt.item_seq = i.item_seq
