SELECT CAST(COUNT(*) AS BIGINT)                                  AS lines,
       CAST(COALESCE(SUM(quantity * price), 0) AS DECIMAL(31,2)) AS total_sale,
       CAST(COALESCE(SUM(profit), 0) AS DECIMAL(20,2))           AS profit
FROM warehouse_lines
WHERE invoicedate IS NULL
