-- Landed rows failing the minimal rules, once per extract_seq, with sorted reasons (DuckDB).
WITH rows AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY extract_seq ORDER BY extract_seq) = 1
), checked AS (
    SELECT extract_seq, batch_id, SalesOrderID, SalesOrderDetailID,
           list_filter([
               CASE WHEN PersonType IS NULL OR PersonType NOT IN ('SC', 'IN', 'SP', 'EM', 'VC', 'GC') THEN 'person_type' END,
               CASE WHEN ToCurrencyCode IS NOT NULL AND ToCurrencyCode <> 'USD' AND AverageRate IS NULL THEN 'rate' END,
               CASE WHEN Status IS NULL OR Status NOT IN (1, 2, 3, 4, 5, 6) THEN 'status' END,
               CASE WHEN TerritoryID IS NULL THEN 'territory' END,
               CASE WHEN TotalDue <> SubTotal + TaxAmt + Freight THEN 'totals' END], lambda x: x IS NOT NULL) AS reasons
    FROM rows
)
SELECT * FROM checked WHERE len(reasons) > 0
