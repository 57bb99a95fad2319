WITH lines AS (
  SELECT *, CAST(date_trunc('month', invoicedate AT TIME ZONE 'UTC') AS DATE) AS month FROM warehouse_lines
)
SELECT GROUPING(month) = 0    AS by_month,
       GROUPING(country) = 0  AS by_country,
       GROUPING(category) = 0 AS by_category,
       month, country, category,
       CAST(COALESCE(SUM(quantity * price), 0) AS DECIMAL(31,2)) AS total_revenue,
       CAST(COALESCE(SUM(profit), 0) AS DECIMAL(20,2))           AS total_profit,
       CAST(COUNT(DISTINCT invoice) AS BIGINT)                   AS total_orders,
       CAST(SUM(margin) AS DOUBLE) / COUNT(margin)               AS avg_margin
FROM lines
GROUP BY CUBE (month, country, category)
