SELECT CAST(row_number() OVER (ORDER BY total_profit DESC, country) AS INTEGER) AS rank,
       country, total_profit
FROM (SELECT country, CAST(SUM(profit) AS DECIMAL(20,2)) AS total_profit
      FROM warehouse_lines WHERE country IS NOT NULL GROUP BY country) g
ORDER BY total_profit DESC, country
LIMIT 10
