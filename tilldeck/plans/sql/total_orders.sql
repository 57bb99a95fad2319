SELECT CAST(COUNT(DISTINCT invoice) AS BIGINT) AS total_orders
FROM warehouse_lines
