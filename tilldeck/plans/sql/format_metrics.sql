WITH k AS (
  SELECT CAST(COALESCE(SUM(quantity * price), 0) AS DECIMAL(31,2)) AS total_revenue,
         CAST(COALESCE(SUM(profit), 0) AS DECIMAL(20,2))           AS total_profit,
         CAST(COUNT(DISTINCT invoice) AS BIGINT)                   AS total_orders,
         CAST(SUM(margin) AS DOUBLE) / COUNT(margin)               AS avg_margin
  FROM warehouse_lines
)
SELECT '$' || format('{:,.2f}', CAST(total_revenue AS DOUBLE)) AS revenue_text,
       '$' || format('{:,.2f}', CAST(total_profit AS DOUBLE))  AS profit_text,
       format('{:,}', total_orders)                            AS orders_text,
       CASE WHEN avg_margin IS NULL THEN NULL
            ELSE format('{:.2f}', avg_margin * 100) || '%' END AS margin_text
FROM k
