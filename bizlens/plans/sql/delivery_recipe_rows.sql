WITH rr AS (
  SELECT pizza_id, pizza_name, unnest(ids) AS topping_id, generate_subscripts(ids, 1) AS pos
  FROM (SELECT *, CASE WHEN (toppings IS NULL OR lower(trim(toppings)) IN ('', 'null')) THEN []::INTEGER[] ELSE list_filter(list_transform(string_split(toppings, ','), lambda p: CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS INTEGER) END), lambda v: v IS NOT NULL) END AS ids FROM pizza_recipes) AS r
)
SELECT pizza_id, topping_id FROM rr
