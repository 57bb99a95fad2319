WITH first_rows AS (
  SELECT * FROM (
    SELECT COALESCE(invoice, '') || '_' || COALESCE(stockcode, '') AS line_item_id, *,
           row_number() OVER (PARTITION BY COALESCE(invoice, '') || '_' || COALESCE(stockcode, '')
                              ORDER BY source_file, source_row) AS rn
    FROM staged_lines) t
  WHERE rn = 1
), after_load AS (
  SELECT line_item_id FROM warehouse_lines
  UNION ALL
  SELECT line_item_id FROM first_rows f
  WHERE NOT EXISTS (SELECT 1 FROM warehouse_lines w WHERE w.line_item_id = f.line_item_id)
)
SELECT line_item_id, CAST(COUNT(*) AS BIGINT) AS copies
FROM after_load
GROUP BY line_item_id
HAVING COUNT(*) > 1 OR line_item_id IS NULL
