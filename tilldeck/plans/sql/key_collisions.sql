WITH pairs AS (
  SELECT COALESCE(invoice, '') || '_' || COALESCE(stockcode, '') AS line_item_id, invoice, stockcode
  FROM staged_lines
  UNION
  SELECT line_item_id, invoice, stockcode FROM warehouse_lines
)
SELECT line_item_id, CAST(COUNT(*) AS BIGINT) AS pairs
FROM pairs
GROUP BY line_item_id
HAVING COUNT(*) > 1
