WITH items AS (
  SELECT order_id,
         CAST(ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY pizza_id, ex, xt, customer_id, order_time) AS INTEGER) AS item_seq,
         customer_id, pizza_id, ex AS exclusions, xt AS extras, order_time
  FROM (SELECT *, CASE WHEN (exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null')) THEN []::INTEGER[] ELSE list_filter(list_transform(string_split(exclusions, ','), lambda p: CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS INTEGER) END), lambda v: v IS NOT NULL) END AS ex, CASE WHEN (extras IS NULL OR lower(trim(extras)) IN ('', 'null')) THEN []::INTEGER[] ELSE list_filter(list_transform(string_split(extras, ','), lambda p: CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS INTEGER) END), lambda v: v IS NOT NULL) END AS xt FROM pizza_orders) AS p
),
bag AS (
  SELECT i.order_id, i.item_seq, r.pizza_name,
         list_concat(list_filter(CASE WHEN (r.toppings IS NULL OR lower(trim(r.toppings)) IN ('', 'null')) THEN []::INTEGER[] ELSE list_filter(list_transform(string_split(r.toppings, ','), lambda p: CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS INTEGER) END), lambda v: v IS NOT NULL) END, lambda x: NOT list_contains(i.exclusions, x)), i.extras) AS ids
  FROM items i JOIN pizza_recipes r ON r.pizza_id = i.pizza_id
),
counted AS (
  SELECT b.order_id, b.item_seq, t.topping_name, COUNT(*) AS n
  FROM (SELECT order_id, item_seq, unnest(ids) AS tid FROM bag) AS b
  JOIN pizza_toppings t ON t.topping_id = b.tid
  GROUP BY b.order_id, b.item_seq, t.topping_id, t.topping_name
)
SELECT bag.order_id, bag.item_seq,
       bag.pizza_name || ': ' || COALESCE((
         SELECT string_agg(CASE WHEN n > 1 THEN CAST(n AS VARCHAR) || 'x' || topping_name ELSE topping_name END,
                           ', ' ORDER BY topping_name)
         FROM counted c WHERE c.order_id = bag.order_id AND c.item_seq = bag.item_seq), '') AS ingredients
FROM bag
