-- Facts of daily loaded, insert-only marts that differ from the lines as last delivered (DuckDB).
WITH landing AS (
    SELECT *, false AS resent FROM order_extract UNION ALL BY NAME SELECT *, true AS resent FROM order_resends
), versions AS (
    SELECT SalesOrderID, SalesOrderDetailID, batch_id,
           CASE WHEN PersonType IS NOT DISTINCT FROM 'IN' THEN 'B2C' ELSE 'B2B' END AS segment,
           {'CustomerID': CustomerID::varchar, 'Freight': round(Freight, 2)::varchar, 'LineTotal': round(LineTotal, 2)::varchar,
            'OrderDate': OrderDate::date::varchar, 'OrderQty': OrderQty::varchar, 'ProductID': ProductID::varchar,
            'StatusID': Status::varchar, 'SubTotal': round(SubTotal, 2)::varchar, 'TaxAmt': round(TaxAmt, 2)::varchar,
            'TerritoryID': TerritoryID::varchar, 'TotalDue': round(TotalDue, 2)::varchar,
            'TotalDueLocalCurrency': round(CASE WHEN coalesce(ToCurrencyCode, 'USD') <> 'USD'
                THEN TotalDue::decimal(24, 6) * AverageRate::decimal(12, 4) ELSE TotalDue::decimal(36, 10) END, 2)::varchar,
            'UnitPrice': round(UnitPrice, 2)::varchar, 'UnitPriceDiscount': round(UnitPriceDiscount, 2)::varchar} AS columns
    FROM landing
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID, batch_id ORDER BY resent DESC, extract_seq DESC) = 1
), latest AS (
    SELECT SalesOrderID, SalesOrderDetailID, arg_max(segment, batch_id) AS segment, arg_max(columns, batch_id) AS columns
    FROM versions GROUP BY ALL
), stored AS (
    SELECT segment, SalesOrderID, SalesOrderDetailID, arg_min(columns, batch_id) AS columns FROM versions GROUP BY ALL
), compared AS (
    SELECT s.segment, SalesOrderID, SalesOrderDetailID, s.segment <> l.segment AS gone, s.columns AS old, l.columns AS new,
           list_filter(['CustomerID', 'Freight', 'LineTotal', 'OrderDate', 'OrderQty', 'ProductID', 'StatusID', 'SubTotal', 'TaxAmt',
                        'TerritoryID', 'TotalDue', 'TotalDueLocalCurrency', 'UnitPrice', 'UnitPriceDiscount'],
                       lambda c: (s.columns::json ->> c) IS DISTINCT FROM (l.columns::json ->> c)) AS changed
    FROM stored s JOIN latest l USING (SalesOrderID, SalesOrderDetailID)
)
SELECT segment, SalesOrderID, SalesOrderDetailID, CASE WHEN gone THEN 'delete' ELSE 'update' END AS action,
       CASE WHEN gone THEN [] ELSE changed END AS changed_columns, old.LineTotal::double AS old_line_total,
       CASE WHEN NOT gone THEN new.LineTotal::double END AS new_line_total
FROM compared WHERE gone OR len(changed) > 0
