SELECT line_item_id, invoice, stockcode, description, quantity, invoicedate, price,
       customer_id, country, desc_low, category, margin, profit,
       CAST(quantity * price AS DECIMAL(21,2)) AS total_sale,
       CAST(row_number() OVER (ORDER BY invoicedate DESC NULLS FIRST, line_item_id) AS BIGINT) AS position
FROM warehouse_lines
