-- Local-currency line revenue per currency and month (DuckDB).
WITH lines AS (
    SELECT *, CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment
    FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), converted AS (
    SELECT coalesce(ToCurrencyCode, 'USD') AS LocalCurrency, strftime(OrderDate, '%Y%m') AS yyyymm,
           round(CASE WHEN coalesce(ToCurrencyCode, 'USD') <> 'USD'
                      THEN CAST(LineTotal AS DECIMAL(24, 6)) * CAST(AverageRate AS DECIMAL(12, 4))
                      ELSE CAST(LineTotal AS DECIMAL(24, 6)) END, 2) AS local_rev
    FROM lines
)
SELECT LocalCurrency, yyyymm, coalesce(CAST(sum(local_rev) AS DECIMAL(38, 2)), 0) AS local_revenue,
       count(*) AS lines, count(*) FILTER (WHERE local_rev IS NULL) AS unconverted
FROM converted GROUP BY 1, 2
