WITH months AS (
  SELECT regexp_replace(customer_id, '\.0$', '') AS customer,
         CAST(date_trunc('month', invoicedate AT TIME ZONE 'UTC') AS DATE) AS month,
         SUM(quantity * price) AS sale
  FROM warehouse_lines
  WHERE quantity > 0 AND invoicedate IS NOT NULL AND customer_id NOT IN ('', 'Unknown', 'nan')
  GROUP BY 1, 2
), firsts AS (
  SELECT customer, MIN(month) AS cohort FROM months GROUP BY customer
)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       COUNT(*) AS customers, CAST(SUM(sale) AS DECIMAL(31,2)) AS total_sale
FROM months JOIN firsts USING (customer)
GROUP BY 1, 2
