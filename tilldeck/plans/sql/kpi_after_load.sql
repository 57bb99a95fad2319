WITH first_rows AS (
  SELECT * FROM (
    SELECT COALESCE(invoice, '') || '_' || COALESCE(stockcode, '') AS line_item_id, *,
           row_number() OVER (PARTITION BY COALESCE(invoice, '') || '_' || COALESCE(stockcode, '')
                              ORDER BY source_file, source_row) AS rn
    FROM staged_lines) t
  WHERE rn = 1
), after_load AS (
  SELECT invoice, quantity, price, margin, profit FROM warehouse_lines
  UNION ALL
  SELECT invoice, quantity, price, margin, profit FROM first_rows f
  WHERE NOT EXISTS (SELECT 1 FROM warehouse_lines w WHERE w.line_item_id = f.line_item_id)
)
SELECT CAST(COALESCE(SUM(quantity * price), 0) AS DECIMAL(31,2)) AS total_revenue,
       CAST(COALESCE(SUM(profit), 0) AS DECIMAL(20,2))           AS total_profit,
       CAST(COUNT(DISTINCT invoice) AS BIGINT)                   AS total_orders,
       CAST(SUM(margin) AS DOUBLE) / COUNT(margin)               AS avg_margin
FROM after_load
