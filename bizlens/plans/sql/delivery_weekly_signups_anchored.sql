SELECT CAST(floor((registration_date - DATE '2021-01-01') / 7) + 1 AS INTEGER) AS week, CAST(COUNT(*) AS BIGINT) AS signups
FROM runners GROUP BY 1
