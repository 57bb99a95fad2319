SELECT line_item_id, invoice, stockcode, description, quantity, invoicedate, price,
       customer_id, country, desc_low, category, margin, profit
FROM warehouse_lines
