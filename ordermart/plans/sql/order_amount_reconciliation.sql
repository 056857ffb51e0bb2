-- Order versions whose header amounts disagree with each other or with their lines (DuckDB).
WITH rows AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY extract_seq ORDER BY extract_seq) = 1
), per_version AS (
    SELECT SalesOrderID, batch_id, CAST(sum(LineTotal) AS DECIMAL(38, 6)) AS line_sum,
           count(DISTINCT SubTotal) > 1 OR count(DISTINCT TaxAmt) > 1 OR count(DISTINCT Freight) > 1
               OR count(DISTINCT TotalDue) > 1 AS inconsistent,
           list(DISTINCT SubTotal) AS subtotals,
           count(*) FILTER (WHERE TotalDue <> SubTotal + TaxAmt + Freight) > 0 AS bad_total
    FROM rows GROUP BY 1, 2
), flagged AS (
    SELECT SalesOrderID, batch_id, line_sum,
           list_filter([CASE WHEN inconsistent THEN 'inconsistent' END,
                        CASE WHEN len(list_filter(subtotals, lambda s: s <> round(line_sum, 4))) > 0 THEN 'subtotal' END,
                        CASE WHEN bad_total THEN 'total' END], lambda x: x IS NOT NULL) AS issues
    FROM per_version
)
SELECT * FROM flagged WHERE len(issues) > 0
