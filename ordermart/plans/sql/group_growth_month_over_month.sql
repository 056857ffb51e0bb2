-- Monthly revenue per group beside the previous calendar month's (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), monthly AS (
    SELECT "Group" AS g, date_trunc('month', OrderDate)::DATE AS m,
           CAST(sum(round(LineTotal, 2)) AS DECIMAL(38, 2)) AS revenue
    FROM lines GROUP BY 1, 2
)
SELECT a.g AS "Group", strftime(a.m, '%Y%m') AS yyyymm, a.revenue AS revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE a.revenue::DOUBLE / p.revenue::DOUBLE - 1 END AS growth
FROM monthly a LEFT JOIN monthly p
  ON a.g IS NOT DISTINCT FROM p.g AND p.m = (a.m - INTERVAL 1 MONTH)::DATE
