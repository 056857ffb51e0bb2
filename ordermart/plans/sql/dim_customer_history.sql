-- Periods of equal customer attributes over the runs of the whole landing (DuckDB).
WITH landing AS (
    SELECT *, false AS resent FROM order_extract UNION ALL BY NAME SELECT *, true AS resent FROM order_resends
), states AS (
    SELECT CustomerID, batch_id, {'a': PersonType, 'b': StoreName, 'c': FirstName, 'd': MiddleName, 'e': LastName,
                                  'f': EmailPromotion, 'g': TerritoryID} AS state
    FROM landing
    QUALIFY row_number() OVER (PARTITION BY CustomerID, batch_id ORDER BY resent DESC, extract_seq DESC) = 1
), changes AS (
    SELECT *, lag(state) OVER (PARTITION BY CustomerID ORDER BY batch_id) AS before FROM states
)
SELECT CustomerID, (row_number() OVER runs)::int AS version, batch_id AS valid_from_batch,
       lead(batch_id) OVER runs AS valid_to_batch, state.a AS PersonType, state.b AS StoreName, state.c AS FirstName,
       state.d AS MiddleName, state.e AS LastName, state.f AS EmailPromotion, state.g AS TerritoryID
FROM changes WHERE before IS NULL OR state IS DISTINCT FROM before
WINDOW runs AS (PARTITION BY CustomerID ORDER BY batch_id)
