-- Columns changed between consecutive versions of each line (DuckDB).
WITH versions AS (
    SELECT * FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID, batch_id ORDER BY extract_seq DESC) = 1
), paired AS (
    SELECT *, lag(batch_id) OVER w AS prev_batch_id, row_number() OVER w AS n
    FROM versions WINDOW w AS (PARTITION BY SalesOrderID, SalesOrderDetailID ORDER BY batch_id)
)
SELECT v.SalesOrderID, v.SalesOrderDetailID, v.batch_id, v.prev_batch_id,
       list_filter([CASE WHEN v."AccountNumber" IS DISTINCT FROM p."AccountNumber" THEN 'AccountNumber' END, CASE WHEN v."AdditionalContactInfo" IS DISTINCT FROM p."AdditionalContactInfo" THEN 'AdditionalContactInfo' END, CASE WHEN v."AverageRate" IS DISTINCT FROM p."AverageRate" THEN 'AverageRate' END, CASE WHEN v."BusinessEntityID" IS DISTINCT FROM p."BusinessEntityID" THEN 'BusinessEntityID' END, CASE WHEN v."CarrierTrackingNumber" IS DISTINCT FROM p."CarrierTrackingNumber" THEN 'CarrierTrackingNumber' END, CASE WHEN v."Color" IS DISTINCT FROM p."Color" THEN 'Color' END, CASE WHEN v."Comment" IS DISTINCT FROM p."Comment" THEN 'Comment' END, CASE WHEN v."CountryRegionCode" IS DISTINCT FROM p."CountryRegionCode" THEN 'CountryRegionCode' END, CASE WHEN v."CreditCardApprovalCode" IS DISTINCT FROM p."CreditCardApprovalCode" THEN 'CreditCardApprovalCode' END, CASE WHEN v."CurrencyRateDate" IS DISTINCT FROM p."CurrencyRateDate" THEN 'CurrencyRateDate' END, CASE WHEN v."CurrencyRateID" IS DISTINCT FROM p."CurrencyRateID" THEN 'CurrencyRateID' END, CASE WHEN v."CustomerID" IS DISTINCT FROM p."CustomerID" THEN 'CustomerID' END, CASE WHEN v."Demographics" IS DISTINCT FROM p."Demographics" THEN 'Demographics' END, CASE WHEN v."DiscontinuedDate" IS DISTINCT FROM p."DiscontinuedDate" THEN 'DiscontinuedDate' END, CASE WHEN v."DueDate" IS DISTINCT FROM p."DueDate" THEN 'DueDate' END, CASE WHEN v."EmailPromotion" IS DISTINCT FROM p."EmailPromotion" THEN 'EmailPromotion' END, CASE WHEN v."EndOfDayRate" IS DISTINCT FROM p."EndOfDayRate" THEN 'EndOfDayRate' END, CASE WHEN v."FinishedGoodsFlag" IS DISTINCT FROM p."FinishedGoodsFlag" THEN 'FinishedGoodsFlag' END, CASE WHEN v."FirstName" IS DISTINCT FROM p."FirstName" THEN 'FirstName' END, CASE WHEN v."Freight" IS DISTINCT FROM p."Freight" THEN 'Freight' END, CASE WHEN v."FromCurrencyCode" IS DISTINCT FROM p."FromCurrencyCode" THEN 'FromCurrencyCode' END, CASE WHEN v."Group" IS DISTINCT FROM p."Group" THEN 'Group' END, CASE WHEN v."LastName" IS DISTINCT FROM p."LastName" THEN 'LastName' END, CASE WHEN v."LineTotal" IS DISTINCT FROM p."LineTotal" THEN 'LineTotal' END, CASE WHEN v."ListPrice" IS DISTINCT FROM p."ListPrice" THEN 'ListPrice' END, CASE WHEN v."MakeFlag" IS DISTINCT FROM p."MakeFlag" THEN 'MakeFlag' END, CASE WHEN v."MiddleName" IS DISTINCT FROM p."MiddleName" THEN 'MiddleName' END, CASE WHEN v."NameStyle" IS DISTINCT FROM p."NameStyle" THEN 'NameStyle' END, CASE WHEN v."OnlineOrderFlag" IS DISTINCT FROM p."OnlineOrderFlag" THEN 'OnlineOrderFlag' END, CASE WHEN v."OrderDate" IS DISTINCT FROM p."OrderDate" THEN 'OrderDate' END, CASE WHEN v."OrderQty" IS DISTINCT FROM p."OrderQty" THEN 'OrderQty' END, CASE WHEN v."PersonID" IS DISTINCT FROM p."PersonID" THEN 'PersonID' END, CASE WHEN v."PersonType" IS DISTINCT FROM p."PersonType" THEN 'PersonType' END, CASE WHEN v."ProductID" IS DISTINCT FROM p."ProductID" THEN 'ProductID' END, CASE WHEN v."ProductName" IS DISTINCT FROM p."ProductName" THEN 'ProductName' END, CASE WHEN v."ProductNumber" IS DISTINCT FROM p."ProductNumber" THEN 'ProductNumber' END, CASE WHEN v."PurchaseOrderNumber" IS DISTINCT FROM p."PurchaseOrderNumber" THEN 'PurchaseOrderNumber' END, CASE WHEN v."RevisionNumber" IS DISTINCT FROM p."RevisionNumber" THEN 'RevisionNumber' END, CASE WHEN v."SalesOrderDetailID" IS DISTINCT FROM p."SalesOrderDetailID" THEN 'SalesOrderDetailID' END, CASE WHEN v."SalesOrderID" IS DISTINCT FROM p."SalesOrderID" THEN 'SalesOrderID' END, CASE WHEN v."SalesOrderNumber" IS DISTINCT FROM p."SalesOrderNumber" THEN 'SalesOrderNumber' END, CASE WHEN v."SellEndDate" IS DISTINCT FROM p."SellEndDate" THEN 'SellEndDate' END, CASE WHEN v."SellStartDate" IS DISTINCT FROM p."SellStartDate" THEN 'SellStartDate' END, CASE WHEN v."ShipDate" IS DISTINCT FROM p."ShipDate" THEN 'ShipDate' END, CASE WHEN v."Size" IS DISTINCT FROM p."Size" THEN 'Size' END, CASE WHEN v."SizeUnitMeasureCode" IS DISTINCT FROM p."SizeUnitMeasureCode" THEN 'SizeUnitMeasureCode' END, CASE WHEN v."Status" IS DISTINCT FROM p."Status" THEN 'Status' END, CASE WHEN v."StoreName" IS DISTINCT FROM p."StoreName" THEN 'StoreName' END, CASE WHEN v."SubTotal" IS DISTINCT FROM p."SubTotal" THEN 'SubTotal' END, CASE WHEN v."Suffix" IS DISTINCT FROM p."Suffix" THEN 'Suffix' END, CASE WHEN v."TaxAmt" IS DISTINCT FROM p."TaxAmt" THEN 'TaxAmt' END, CASE WHEN v."TerritoryID" IS DISTINCT FROM p."TerritoryID" THEN 'TerritoryID' END, CASE WHEN v."Title" IS DISTINCT FROM p."Title" THEN 'Title' END, CASE WHEN v."ToCurrencyCode" IS DISTINCT FROM p."ToCurrencyCode" THEN 'ToCurrencyCode' END, CASE WHEN v."TotalDue" IS DISTINCT FROM p."TotalDue" THEN 'TotalDue' END, CASE WHEN v."UnitPrice" IS DISTINCT FROM p."UnitPrice" THEN 'UnitPrice' END, CASE WHEN v."UnitPriceDiscount" IS DISTINCT FROM p."UnitPriceDiscount" THEN 'UnitPriceDiscount' END, CASE WHEN v."Weight" IS DISTINCT FROM p."Weight" THEN 'Weight' END, CASE WHEN v."WeightUnitMeasureCode" IS DISTINCT FROM p."WeightUnitMeasureCode" THEN 'WeightUnitMeasureCode' END], lambda x: x IS NOT NULL) AS changed_columns
FROM paired v JOIN paired p ON v.SalesOrderID = p.SalesOrderID AND v.SalesOrderDetailID = p.SalesOrderDetailID
  AND p.n = v.n - 1
