WITH p AS (SELECT *, CASE WHEN (exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null')) THEN []::INTEGER[] ELSE list_filter(list_transform(string_split(exclusions, ','), lambda p: CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS INTEGER) END), lambda v: v IS NOT NULL) END AS ex, CASE WHEN (extras IS NULL OR lower(trim(extras)) IN ('', 'null')) THEN []::INTEGER[] ELSE list_filter(list_transform(string_split(extras, ','), lambda p: CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS INTEGER) END), lambda v: v IS NOT NULL) END AS xt FROM pizza_orders)
SELECT order_id, customer_id, pizza_id, order_time, ex[1] AS exclusions, ex[2] AS exclusions_2,
       xt[1] AS extras, xt[2] AS extras_2
FROM p
