SELECT CAST(COALESCE(SUM(quantity * price), 0) AS DECIMAL(31,2)) AS total_revenue
FROM warehouse_lines
