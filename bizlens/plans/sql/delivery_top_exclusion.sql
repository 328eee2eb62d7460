WITH ids AS (SELECT unnest(CASE WHEN (exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null')) THEN []::INTEGER[] ELSE list_filter(list_transform(string_split(exclusions, ','), lambda p: CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS INTEGER) END), lambda v: v IS NOT NULL) END) AS topping_id FROM pizza_orders)
SELECT t.topping_name, CAST(COUNT(*) AS BIGINT) AS times
FROM ids JOIN pizza_toppings t USING (topping_id)
GROUP BY t.topping_name ORDER BY times DESC, topping_name LIMIT 1
