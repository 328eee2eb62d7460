WITH nid AS (SELECT MAX(pizza_id) + 1 AS id FROM pizza_recipes),
tops AS (SELECT string_agg(CAST(topping_id AS VARCHAR), ', ' ORDER BY topping_id) AS t FROM pizza_toppings)
SELECT pizza_id, pizza_name, toppings FROM pizza_recipes WHERE pizza_id <> (SELECT id FROM nid)
UNION ALL
SELECT CAST(id AS INTEGER), 'Supreme', t FROM nid, tops
