-- Ids on extract rows missing from the reference tables (DuckDB).
SELECT 'product' AS kind, ProductID AS id, count(*) AS rows FROM order_extract
WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT ProductID FROM products WHERE ProductID IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'territory', TerritoryID, count(*) FROM order_extract
WHERE TerritoryID IS NOT NULL AND TerritoryID NOT IN (SELECT TerritoryID FROM territories WHERE TerritoryID IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'currency_rate', CurrencyRateID, count(*) FROM order_extract
WHERE CurrencyRateID IS NOT NULL
  AND CurrencyRateID NOT IN (SELECT CurrencyRateID FROM currency_rates WHERE CurrencyRateID IS NOT NULL) GROUP BY 1, 2
