WITH first_rows AS (
  SELECT * FROM (
    SELECT COALESCE(invoice, '') || '_' || COALESCE(stockcode, '') AS line_item_id, *,
           row_number() OVER (PARTITION BY COALESCE(invoice, '') || '_' || COALESCE(stockcode, '')
                              ORDER BY source_file, source_row) AS rn
    FROM staged_lines) t
  WHERE rn = 1
), added AS (
  SELECT * FROM first_rows f
  WHERE NOT EXISTS (SELECT 1 FROM warehouse_lines w WHERE w.line_item_id = f.line_item_id)
)
SELECT CAST(timezone('UTC', invoicedate) AS DATE)  AS day,
       CAST(COUNT(*) AS BIGINT)                     AS added_lines,
       CAST(SUM(quantity * price) AS DECIMAL(31,2)) AS total_sale,
       CAST(SUM(profit) AS DECIMAL(20,2))           AS profit
FROM added
WHERE invoicedate IS NOT NULL
GROUP BY 1
