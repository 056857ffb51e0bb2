-- Territories whose current lines resolve to several local currencies (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
), per_territory AS (
    SELECT TerritoryID, list_sort(list(DISTINCT coalesce(ToCurrencyCode, 'USD'))) AS currencies, count(*) AS lines
    FROM lines GROUP BY 1
)
SELECT * FROM per_territory WHERE len(currencies) >= 2
