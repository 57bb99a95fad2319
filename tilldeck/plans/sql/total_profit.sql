SELECT CAST(COALESCE(SUM(profit), 0) AS DECIMAL(20,2)) AS total_profit
FROM warehouse_lines
