SELECT CAST(COALESCE(SUM(quantity * price), 0) AS DECIMAL(31,2)) AS total_revenue,
       CAST(COALESCE(SUM(profit), 0) AS DECIMAL(20,2))           AS total_profit,
       CAST(COUNT(DISTINCT invoice) AS BIGINT)                   AS total_orders,
       CAST(SUM(margin) AS DOUBLE) / COUNT(margin)               AS avg_margin
FROM warehouse_lines
