SELECT line_item_id, invoice, stockcode, description, quantity, invoicedate, price,
       customer_id, country, desc_low, category, margin, profit
FROM (
  SELECT COALESCE(invoice, '') || '_' || COALESCE(stockcode, '') AS line_item_id, *,
         row_number() OVER (PARTITION BY COALESCE(invoice, '') || '_' || COALESCE(stockcode, '')
                            ORDER BY source_file, source_row) AS rn
  FROM staged_lines) t
WHERE rn = 1
