WITH items AS (
  SELECT DISTINCT invoice, stockcode FROM warehouse_lines
  WHERE quantity > 0 AND invoice NOT IN ('Unknown', 'nan') AND stockcode NOT IN ('Unknown', 'nan')
), pairs AS (
  SELECT a.stockcode, b.stockcode AS partner, COUNT(*) AS invoices
  FROM items a JOIN items b ON a.invoice = b.invoice AND a.stockcode <> b.stockcode
  GROUP BY a.stockcode, b.stockcode
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY invoices DESC, partner) AS place FROM pairs
)
SELECT stockcode, CAST(place AS INTEGER) AS rank, partner, invoices FROM ranked WHERE place <= 10
