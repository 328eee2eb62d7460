SELECT CAST(weekofyear(registration_date) AS INTEGER) AS week, CAST(COUNT(*) AS BIGINT) AS signups
FROM runners GROUP BY 1
