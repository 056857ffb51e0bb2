-- Product and name attributes with NULL replaced by their defaults (DuckDB).
WITH lines AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY batch_id DESC, extract_seq DESC) = 1
)
SELECT SalesOrderID, SalesOrderDetailID, coalesce(Color, 'N/A') AS Color, coalesce(Size, '0') AS Size,
       coalesce(Weight, 0)::DECIMAL(8, 2) AS Weight, coalesce(SizeUnitMeasureCode, 'N/A') AS SizeUnitMeasureCode,
       coalesce(WeightUnitMeasureCode, 'N/A') AS WeightUnitMeasureCode, coalesce(MiddleName, '') AS MiddleName
FROM lines
