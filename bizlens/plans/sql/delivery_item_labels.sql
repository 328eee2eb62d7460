WITH p AS (SELECT *, CASE WHEN (exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null')) THEN []::INTEGER[] ELSE list_filter(list_transform(string_split(exclusions, ','), lambda p: CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS INTEGER) END), lambda v: v IS NOT NULL) END AS ex, CASE WHEN (extras IS NULL OR lower(trim(extras)) IN ('', 'null')) THEN []::INTEGER[] ELSE list_filter(list_transform(string_split(extras, ','), lambda p: CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS INTEGER) END), lambda v: v IS NOT NULL) END AS xt FROM pizza_orders),
s AS (
  SELECT r.pizza_name, t1.topping_name AS e1, t2.topping_name AS e2, t3.topping_name AS x1, t4.topping_name AS x2
  FROM p JOIN pizza_recipes r ON r.pizza_id = p.pizza_id
  LEFT JOIN pizza_toppings t1 ON t1.topping_id = p.ex[1]
  LEFT JOIN pizza_toppings t2 ON t2.topping_id = p.ex[2]
  LEFT JOIN pizza_toppings t3 ON t3.topping_id = p.xt[1]
  LEFT JOIN pizza_toppings t4 ON t4.topping_id = p.xt[2]
)
SELECT pizza_name, e1 AS exclusion_1, e2 AS exclusion_2, x1 AS extra_1, x2 AS extra_2,
  CASE
    WHEN e1 IS NOT NULL AND x1 IS NULL AND e2 IS NULL THEN pizza_name || ' - Exclude ' || e1
    WHEN e1 IS NOT NULL AND e2 IS NOT NULL AND x1 IS NULL THEN pizza_name || ' - Exclude ' || e1 || ', ' || e2
    WHEN e1 IS NOT NULL AND x1 IS NOT NULL AND e2 IS NULL AND x2 IS NULL THEN pizza_name || ' - Exclude ' || e1 || ', - Extra ' || x1
    WHEN e1 IS NULL AND x1 IS NOT NULL AND x2 IS NULL THEN pizza_name || ' - Extra ' || x1
    WHEN e1 IS NULL AND x1 IS NOT NULL AND x2 IS NOT NULL THEN pizza_name || ' - Extra ' || x1 || ', ' || x2
    WHEN e1 IS NOT NULL AND e2 IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL
      THEN pizza_name || ' - Exclude ' || e1 || ', ' || e2 || ', - Extra ' || x1 || ', ' || x2
    ELSE pizza_name END AS label
FROM s
