SELECT line_item_id, CAST(quantity * price AS DECIMAL(21,2)) AS total_sale
FROM warehouse_lines
