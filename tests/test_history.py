"""Tables that grow with later runs end up the same however the runs were grouped."""

from ordermart.plans import catalog


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_column_profile_counts_what_is_stored(spark, small_dir):
    rows = {(r.table_name, r.column_name): r for r in catalog.run_mart_column_profile(spark, small_dir).collect()}
    assert len({table for table, _ in rows}) == 14
    for table, key in (("Dim_Status", "StatusID"), ("Dim_Product", "ProductID"), ("Dim_Customer", "CustomerID"), ("Dim_Date", "OrderDate")):
        for segment in ("b2c", "b2b"):
            row = rows[f"{segment}.{table}", key]
            assert row.distinct_count + (row.null_count > 0) == row.row_count > 0
