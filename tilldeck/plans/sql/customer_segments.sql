-- Customers scored from 1 to 5 by how many fifths of all customers do worse.
WITH lines AS (
    SELECT regexp_replace(customer_id, '\.0$', '') AS customer, invoice, invoicedate, quantity,
           CAST(quantity AS DECIMAL(20, 0)) * price AS sale
    FROM warehouse_lines
    WHERE invoicedate IS NOT NULL
), customers AS (
    SELECT customer,
           CAST(max(invoicedate) FILTER (quantity > 0) AS DATE) AS last_day,
           count(DISTINCT invoice) FILTER (quantity > 0) AS invoices,
           CAST(sum(sale) AS DECIMAL(31, 2)) AS total_sale
    FROM lines
    WHERE customer NOT IN ('', 'Unknown', 'nan')
    GROUP BY customer
    HAVING count(*) FILTER (quantity > 0) > 0
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INT) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INT) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_sale) - 1) // count(*) OVER () AS INT) AS monetary
FROM customers
