SELECT CAST(SUM(margin) AS DOUBLE) / COUNT(margin) AS avg_margin
FROM warehouse_lines
