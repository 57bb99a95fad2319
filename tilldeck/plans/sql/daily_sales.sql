SELECT CAST(timezone('UTC', invoicedate) AS DATE)  AS day,
       CAST(SUM(quantity * price) AS DECIMAL(31,2)) AS total_sale,
       CAST(SUM(profit) AS DECIMAL(20,2))           AS profit
FROM warehouse_lines
WHERE invoicedate IS NOT NULL
GROUP BY 1
