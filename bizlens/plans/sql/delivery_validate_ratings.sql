SELECT rating_id, order_id, rating, comment,
       COALESCE((rating IS NULL OR rating BETWEEN 1 AND 5) AND (comment IS NULL OR length(comment) <= 50), false) AS is_valid
FROM order_ratings
