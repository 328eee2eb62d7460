WITH items AS (
  SELECT order_id,
         CAST(ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY pizza_id, ex, xt, customer_id, order_time) AS INTEGER) AS item_seq,
         customer_id, pizza_id, ex AS exclusions, xt AS extras, order_time
  FROM (SELECT *, CASE WHEN (exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null')) THEN []::INTEGER[] ELSE list_filter(list_transform(string_split(exclusions, ','), lambda p: CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS INTEGER) END), lambda v: v IS NOT NULL) END AS ex, CASE WHEN (extras IS NULL OR lower(trim(extras)) IN ('', 'null')) THEN []::INTEGER[] ELSE list_filter(list_transform(string_split(extras, ','), lambda p: CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS INTEGER) END), lambda v: v IS NOT NULL) END AS xt FROM pizza_orders) AS p
), rr AS (
  SELECT pizza_id, pizza_name, unnest(ids) AS topping_id, generate_subscripts(ids, 1) AS pos
  FROM (SELECT *, CASE WHEN (toppings IS NULL OR lower(trim(toppings)) IN ('', 'null')) THEN []::INTEGER[] ELSE list_filter(list_transform(string_split(toppings, ','), lambda p: CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS INTEGER) END), lambda v: v IS NOT NULL) END AS ids FROM pizza_recipes) AS r
),
ing AS (
  SELECT i.order_id, i.item_seq, rr.pizza_name, rr.topping_id, t.topping_name,
         CASE WHEN list_contains(i.extras, rr.topping_id) THEN '2x' || t.topping_name
              WHEN list_contains(i.exclusions, rr.topping_id) THEN ''
              ELSE t.topping_name END AS token
  FROM items i JOIN rr ON rr.pizza_id = i.pizza_id JOIN pizza_toppings t ON t.topping_id = rr.topping_id
)
SELECT order_id, item_seq,
       pizza_name || ': ' || COALESCE(string_agg(token, ', ' ORDER BY token) FILTER (WHERE token <> ''), '') AS ingredients
FROM ing GROUP BY order_id, item_seq, pizza_name
