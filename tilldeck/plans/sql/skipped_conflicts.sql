WITH keyed AS (
  SELECT COALESCE(invoice, '') || '_' || COALESCE(stockcode, '') AS line_item_id, *
  FROM staged_lines
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY source_file, source_row) AS rn
  FROM keyed
), kept AS (
  SELECT line_item_id, invoice, stockcode, description, quantity, invoicedate, price,
         customer_id, country, desc_low, category, margin, profit, TRUE AS in_core
  FROM warehouse_lines
  UNION ALL
  SELECT line_item_id, invoice, stockcode, description, quantity, invoicedate, price,
         customer_id, country, desc_low, category, margin, profit, FALSE AS in_core
  FROM ranked r
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM warehouse_lines w WHERE w.line_item_id = r.line_item_id)
)
SELECT r.source_file, r.source_row, r.line_item_id,
       CASE WHEN k.in_core THEN 'in_core' ELSE 'later_in_batch' END AS reason,
       (r.invoice IS DISTINCT FROM k.invoice OR r.stockcode IS DISTINCT FROM k.stockcode
        OR r.description IS DISTINCT FROM k.description OR r.quantity IS DISTINCT FROM k.quantity
        OR r.invoicedate IS DISTINCT FROM k.invoicedate OR r.price IS DISTINCT FROM k.price
        OR r.customer_id IS DISTINCT FROM k.customer_id OR r.country IS DISTINCT FROM k.country
        OR r.desc_low IS DISTINCT FROM k.desc_low OR r.category IS DISTINCT FROM k.category
        OR r.margin IS DISTINCT FROM k.margin OR r.profit IS DISTINCT FROM k.profit) AS differs
FROM ranked r JOIN kept k ON r.line_item_id = k.line_item_id
WHERE k.in_core OR r.rn > 1
