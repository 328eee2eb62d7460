SELECT CAST(MAX(TRY_CAST(NULLIF(regexp_replace(duration, '[A-Za-z ]', '', 'g'), '') AS INTEGER)) - MIN(TRY_CAST(NULLIF(regexp_replace(duration, '[A-Za-z ]', '', 'g'), '') AS INTEGER)) AS INTEGER) AS range_minutes FROM runner_orders
