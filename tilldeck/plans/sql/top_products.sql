SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, description) AS INTEGER) AS rank,
       description, total_quantity
FROM (SELECT description, CAST(SUM(quantity) AS BIGINT) AS total_quantity
      FROM warehouse_lines WHERE description IS NOT NULL GROUP BY description) g
ORDER BY total_quantity DESC, description
LIMIT 10
