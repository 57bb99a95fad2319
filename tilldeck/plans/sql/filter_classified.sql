SELECT * FROM warehouse_lines
WHERE category IS NOT NULL AND category <> 'unclassified'
