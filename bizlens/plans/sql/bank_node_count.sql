SELECT CAST(COUNT(DISTINCT node_id) AS BIGINT) AS nodes FROM customer_nodes
