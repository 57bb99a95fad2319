WITH lines AS (
  SELECT line_item_id, regexp_replace(customer_id, '\.0$', '') AS customer, stockcode, invoicedate, quantity, price
  FROM warehouse_lines
  WHERE invoicedate IS NOT NULL AND quantity <> 0 AND stockcode NOT IN ('', 'Unknown', 'nan')
), running AS (
  SELECT *, SUM(greatest(quantity, 0)) OVER so_far AS bought, SUM(greatest(-quantity, 0)) OVER so_far AS returned
  FROM lines WHERE customer NOT IN ('', 'Unknown', 'nan')
  WINDOW so_far AS (PARTITION BY customer, stockcode ORDER BY invoicedate, quantity < 0, line_item_id ROWS UNBOUNDED PRECEDING)
), matched AS (
  SELECT *, returned - greatest(0, MAX(returned - bought) OVER so_far) AS taken
  FROM running
  WINDOW so_far AS (PARTITION BY customer, stockcode ORDER BY invoicedate, quantity < 0, line_item_id ROWS UNBOUNDED PRECEDING)
), returns AS (
  SELECT *, coalesce(lag(taken) OVER (PARTITION BY customer, stockcode ORDER BY invoicedate, quantity < 0, line_item_id), 0) AS before
  FROM matched
), pairs AS (
  SELECT r.line_item_id AS return_id, p.line_item_id AS purchase_id, r.price - p.price AS above,
         CAST(least(r.taken, p.bought) - greatest(r.before, p.bought - p.quantity) AS BIGINT) AS units
  FROM returns r JOIN running p
    ON r.customer = p.customer AND r.stockcode = p.stockcode AND r.quantity < 0 AND p.quantity > 0
   AND p.bought - p.quantity < r.taken AND p.bought > r.before AND r.taken > r.before
)
SELECT return_id, purchase_id, units, CAST(units * above AS DECIMAL(22,2)) AS overpaid FROM pairs
UNION ALL
SELECT line_item_id, NULL, CAST(-quantity - (taken - before) AS BIGINT), NULL
FROM returns WHERE quantity < 0 AND -quantity > taken - before
