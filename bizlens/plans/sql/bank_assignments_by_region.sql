SELECT region_id, CAST(COUNT(*) AS BIGINT) AS assignments
FROM (SELECT DISTINCT * FROM customer_nodes) AS n
GROUP BY region_id
