SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, category) AS INTEGER) AS rank,
       category, total_revenue
FROM (SELECT category, CAST(SUM(quantity * price) AS DECIMAL(31,2)) AS total_revenue
      FROM warehouse_lines
      WHERE category IS NOT NULL AND category <> 'unclassified'
      GROUP BY category) g
ORDER BY total_revenue DESC, category
LIMIT 10
