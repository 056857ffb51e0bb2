-- Each customer's latest person type, encoded and labelled (DuckDB).
WITH latest AS (
    SELECT CustomerID, arg_max_null(PersonType, (batch_id, extract_seq)) AS RawPersonType
    FROM order_extract GROUP BY CustomerID
), coded AS (
    SELECT CustomerID, RawPersonType,
           CASE RawPersonType WHEN 'SC' THEN 1 WHEN 'IN' THEN 2 WHEN 'SP' THEN 3 WHEN 'EM' THEN 4
                              WHEN 'VC' THEN 5 WHEN 'GC' THEN 6 ELSE 7 END::INTEGER AS PersonTypeCode
    FROM latest
)
SELECT CustomerID, RawPersonType, PersonTypeCode,
       ['Store contact', 'Individual customer', 'Sales person', 'Employee', 'Vendor contact',
        'General contact', 'Unknown'][PersonTypeCode] AS PersonTypeDescription,
       CASE WHEN PersonTypeCode = 2 THEN 'B2C' ELSE 'B2B' END AS segment
FROM coded
