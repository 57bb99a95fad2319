WITH daily AS (
  SELECT CAST(timezone('UTC', invoicedate) AS DATE)  AS day,
         CAST(SUM(quantity * price) AS DECIMAL(31,2)) AS total_sale,
         CAST(SUM(profit) AS DECIMAL(20,2))           AS profit
  FROM warehouse_lines
  WHERE invoicedate IS NOT NULL
  GROUP BY 1
), spine AS (
  SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily
  HAVING MIN(day) IS NOT NULL
)
SELECT s.day,
       CAST(COALESCE(d.total_sale, 0) AS DECIMAL(31,2)) AS total_sale,
       CAST(COALESCE(d.profit, 0) AS DECIMAL(20,2))     AS profit
FROM spine s LEFT JOIN daily d ON s.day = d.day
