SELECT * FROM warehouse_lines WHERE description IS NOT NULL
