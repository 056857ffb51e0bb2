-- Latest published rate on or before the order date for foreign lines without one (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), needing AS (
    SELECT l.SalesOrderID, l.SalesOrderDetailID, t.CurrencyCode, CAST(l.OrderDate AS DATE) AS d, l.TotalDue
    FROM lines l JOIN territories t ON l.TerritoryID = t.TerritoryID
    WHERE t.CurrencyCode <> 'USD' AND l.AverageRate IS NULL
), matched AS (
    SELECT n.SalesOrderID, n.SalesOrderDetailID, n.CurrencyCode, n.TotalDue,
           arg_max({'rate_date': CAST(r.CurrencyRateDate AS DATE), 'rate': r.AverageRate}, r.CurrencyRateDate) AS m
    FROM needing n LEFT JOIN currency_rates r
      ON r.ToCurrencyCode = n.CurrencyCode AND CAST(r.CurrencyRateDate AS DATE) <= n.d
    GROUP BY 1, 2, 3, 4
)
SELECT SalesOrderID, SalesOrderDetailID, CurrencyCode, m.rate_date AS rate_date, m.rate AS AverageRate,
       CAST(round(CAST(TotalDue AS DECIMAL(24, 6)) * CAST(m.rate AS DECIMAL(12, 4)), 2) AS DECIMAL(38, 2))
           AS TotalDueLocalCurrency
FROM matched
