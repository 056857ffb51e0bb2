"""Stops, odd deliveries and large inputs: what jobs must get right when things do not go smoothly."""

import random

import pytest
from pyspark.sql import functions as F

from ordermart.operators.graph import components
from ordermart.operators.ranking import global_rank
from ordermart.plans import bronze, gold, quality, reports, silver
from ordermart.plans.lines import open_lines
from ordermart.rules import LINE_KEY
from ordermart.sources import tables
from ordermart.sources.extract import LandedSchemaMismatch, read_source, table_path

KEYED = LINE_KEY + ["batch_id", "extract_seq", "Status", "OrderQty", "LineTotal"]


def _rows(df, cols=KEYED):
    return sorted(tuple(r) for r in df.select(*cols).collect())


class Stop(Exception):
    """Stands for a driver that is lost."""


def _halves(spark, small_dir):
    runs = sorted(r[0] for r in read_source(spark, small_dir, "order_extract").select("batch_id").distinct().collect())
    return runs[len(runs) // 3], runs[2 * len(runs) // 3]


@pytest.mark.parametrize("step", ["set_mark", "overwrite_partitions", "remove_own_folder"])
def test_ingest_survives_a_stop_at_any_step(spark, small_dir, scratch, monkeypatch, step):
    landing, table = table_path(small_dir, "order_extract"), f"{scratch}/bronze"
    first, second = _halves(spark, small_dir)
    bronze.ingest(spark, landing, table, upto_batch=first, block_size=7)

    def stop(*_):
        raise Stop

    with monkeypatch.context() as patched:
        patched.setattr(tables, step, stop)
        with pytest.raises(Stop):
            bronze.ingest(spark, landing, table, upto_batch=second, block_size=7)
    bronze.ingest(spark, landing, table, block_size=7)  # with runs that the stopped ingest did not have
    assert _rows(bronze.read_bronze(spark, table)) == _rows(open_lines(spark, small_dir))


def test_ingest_survives_a_stop_while_blocks_are_swapped(spark, small_dir, scratch, monkeypatch):
    landing, table = table_path(small_dir, "order_extract"), f"{scratch}/bronze"
    first, second = _halves(spark, small_dir)
    bronze.ingest(spark, landing, table, upto_batch=first, block_size=7)
    swap = tables.overwrite_partitions

    def half_swap(df, path, partition_by):
        swap(df.where(F.pmod(F.xxhash64("SalesOrderDetailID"), F.lit(2)) == 0), path, partition_by)  # rows are missing
        raise Stop

    with monkeypatch.context() as patched:
        patched.setattr(tables, "overwrite_partitions", half_swap)
        with pytest.raises(Stop):
            bronze.ingest(spark, landing, table, upto_batch=second, block_size=7)
    bronze.ingest(spark, landing, table, block_size=7)
    assert _rows(bronze.read_bronze(spark, table)) == _rows(open_lines(spark, small_dir))


def test_global_rank_gives_every_position_once(spark):
    rows = spark.range(400_000).select("id", F.xxhash64("id").alias("order"))
    ranked = global_rank(rows, [F.col("order"), F.col("id")], partitions=8)
    assert ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (400_000, 400_000, 1, 400_000)


def test_components_of_a_long_chain(spark):
    pairs = [(i, i // 2) for i in range(600)] + [(i, 1000 + (i + 1) // 2) for i in range(600)] + [(900, None), (901, None)]
    random.Random(1).shuffle(pairs)
    found = components(spark.createDataFrame(pairs, "node long, link long"), "node", "link",
                       nodes=spark.createDataFrame([(i,) for i in [*range(600), 900, 901]], "node long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(600)} | {(900, 900), (901, 901)}


@pytest.mark.parametrize("change", [lambda d: d.drop("Status"), lambda d: d.withColumn("New", F.lit(1)), lambda d: d.withColumn("Status", F.col("Status").cast("long"))])
def test_landed_files_with_another_schema_are_refused(spark, small_dir, scratch, change):
    change(read_source(spark, small_dir, "order_extract")).write.parquet(f"{scratch}/landing")
    with pytest.raises(LandedSchemaMismatch):
        bronze.ingest(spark, f"{scratch}/landing", f"{scratch}/bronze")
    with pytest.raises(LandedSchemaMismatch):
        quality.quarantine(spark, f"{scratch}/landing", f"{scratch}/quarantine")


def test_quarantine_adds_a_row_once(spark, small_dir, scratch):
    landing = table_path(small_dir, "order_extract")
    first = quality.quarantine(spark, landing, f"{scratch}/q").count()
    assert quality.quarantine(spark, landing, f"{scratch}/q").count() == first > 0


def test_members_take_the_earlier_of_two_orders_of_one_day(spark, small_dir):
    line = open_lines(spark, small_dir).where("PersonType = 'IN' and TerritoryID is not null").limit(1)
    later = {"SalesOrderID": F.lit(1).cast("long"), "OrderDate": F.expr("timestamp_ntz'2024-05-01 14:00:00'")}
    later |= {c: F.lit("later") for c in ("LastName", "ProductName", "Group")}
    earlier = {"SalesOrderID": F.lit(2).cast("long"), "OrderDate": F.expr("timestamp_ntz'2024-05-01 05:00:00'")}
    earlier |= {c: F.lit("earlier") for c in ("LastName", "ProductName", "Group")}
    segments = silver.split(silver.enrich(silver.flatten(line.withColumns(later).unionByName(line.withColumns(earlier)))))
    consumer = segments["B2C"]
    business = silver.split(silver.enrich(silver.flatten(line.withColumns(later | {"PersonType": F.lit("SC")}).unionByName(
        line.withColumns(earlier | {"PersonType": F.lit("SC")})))))["B2B"]
    for segment, spec, column in [(consumer, gold.CUSTOMER_B2C, "LastName"), (business, gold.CUSTOMER_B2B, "LastName"),
                                  (consumer, gold.PRODUCT, "ProductName"), (consumer, gold.TERRITORY, "Group")]:
        assert [r[0] for r in spec.build(segment).select(column).collect()] == ["earlier"]


def test_an_order_of_two_customers_counts_for_both(spark, small_dir):
    order = open_lines(spark, small_dir).where("TotalDue is not null").limit(1)
    other = order.withColumns({"CustomerID": F.lit(-5).cast("long"), "SalesOrderDetailID": F.lit(-1).cast("long"),
                               "batch_id": F.col("batch_id") - 1, "TotalDue": F.lit(1).cast("decimal(19,4)")})
    found = {r.CustomerID: r.total_due for r in reports.customer_order_summary(order.unionByName(other)).collect()}
    due = order.select(F.round("TotalDue", 2)).first()[0]
    assert len(found) == 2 and set(found.values()) == {due}


def test_discounts_are_exact(spark, small_dir):
    line = open_lines(spark, small_dir).limit(1).withColumns({
        "UnitPrice": F.lit("1234567.8901").cast("decimal(19,4)"), "OrderQty": F.lit(3),
        "UnitPriceDiscount": F.lit("0.3333").cast("decimal(19,4)")})
    assert str(reports.discount_cost_by_product(line).first().discount) == "1234444.43"
