WITH b AS (
  SELECT discount // 5 AS band_no, txn_id, SUM(qty) AS qty, SUM(qty * price) AS revenue,
         SUM(qty * price * discount) AS cents
  FROM retail_sales GROUP BY discount // 5, txn_id
)
SELECT CAST(band_no * 5 AS VARCHAR) || '-' || CAST(band_no * 5 + 4 AS VARCHAR) || ' %' AS band,
       CAST(COUNT(*) AS BIGINT) AS txns, CAST(SUM(qty) AS BIGINT) AS quantity,
       CAST(SUM(revenue) AS BIGINT) AS revenue, CAST(SUM(cents) AS DOUBLE) / 100 AS discount
FROM b GROUP BY band_no
