SELECT source_file, source_row, invoice, stockcode,
       COALESCE(invoice, '') || '_' || COALESCE(stockcode, '') AS line_item_id
FROM staged_lines
