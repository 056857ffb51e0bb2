"""Whole order lines travel once: what is grouped by line or joined by order uses the same shuffle."""

import glob
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ordermart.operators.versions import side_by_side
from ordermart.plans import bronze, erasure, gold, quality, silver
from ordermart.plans.lines import open_lines, read_extract_table
from ordermart.sources.extract import table_path
from ordermart.sources.tables import merge_keyed, stage_and_replace
from ordermart.streaming import landing as streams


def _shuffles(df, column: str) -> int:
    """How many shuffles carry a column."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", plan)
    assert inputs
    return sum(f"{column}#" in columns for columns in inputs)


def test_document_fields_join_lines_where_they_are(spark, small_dir):
    assert _shuffles(silver.flatten(open_lines(spark, small_dir)), "Comment") == 1


def test_documents_travel_with_their_lines_alone(spark, small_dir):
    assert _shuffles(silver.flatten(open_lines(spark, small_dir)), "Demographics") == 1


def test_stored_lines_are_flattened_where_they_are(spark, small_dir):
    lines = open_lines(spark, small_dir).localCheckpoint()
    flat = silver.flatten(lines, group=None)
    assert "Exchange" not in flat._jdf.queryExecution().toString()
    assert sorted(map(str, flat.collect())) == sorted(map(str, silver.flatten(lines).collect()))


def test_lines_of_an_order_keep_their_own_documents(spark):
    # Documents made up for the test: one order has two customers' documents, a line without any, and a line that came twice.
    doc = "<a><Education>{}</Education></a>"
    rows = [(1, 1, doc.format("x")), (1, 2, doc.format("y")), (1, 3, None), (1, 4, doc.format("x")), (1, 4, doc.format("x")),
            (2, 1, doc.format("z")), (None, 1, doc.format("w"))]
    lines = spark.createDataFrame(rows, "SalesOrderID bigint, SalesOrderDetailID bigint, Demographics string")
    found = silver.with_document_fields(lines, contact=False).select("SalesOrderID", "SalesOrderDetailID", "Education").collect()
    expected = [(1, 1, "x"), (1, 2, "y"), (1, 3, None), (1, 4, "x"), (1, 4, "x"), (2, 1, "z"), (None, 1, "w")]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_versions_are_compared_where_they_are(spark, small_dir):
    assert _shuffles(quality.line_version_changes(read_extract_table(spark, small_dir)), "SalesOrderID") == 1


def test_first_ingest_writes_its_rows_once(spark, small_dir, scratch):
    bronze.ingest(spark, table_path(small_dir, "order_extract"), f"{scratch}/bronze")
    assert os.listdir(scratch) == ["bronze"]


def test_copies_are_dropped_among_the_rows_of_an_order(spark):
    # Rows made up for the test: the second was delivered twice.
    rows = spark.createDataFrame([(1, 10, "a"), (1, 11, "b"), (1, 11, "b"), (2, 12, "a")],
                                 "SalesOrderID bigint, extract_seq bigint, Comment string")
    once = streams.without_copies(rows)
    assert _shuffles(once, "Comment") == 1
    assert "hashpartitioning(SalesOrderID" in once._jdf.queryExecution().toString()
    assert sorted(tuple(r) for r in once.collect()) == [(1, 10, "a"), (1, 11, "b"), (2, 12, "a")]


def test_large_tables_are_dealt_to_more_tasks(spark):
    assert side_by_side(spark.range(1_000_000), "id").rdd.getNumPartitions() == 10


def test_large_merges_are_dealt_to_more_tasks(spark, scratch):
    rows = spark.range(1_000_000).selectExpr("id", "id AS version", "id div 1000000 AS block")
    merge_keyed(spark, rows, f"{scratch}/merged", ["id"], ["version"], "block")
    files = glob.glob(f"{scratch}/merged/block=0/*.parquet")
    assert len(files) == 10
    assert pq.ParquetFile(files[0]).metadata.row_group(0).column(0).compression == "ZSTD"


def test_replaced_partitions_keep_their_rows_and_the_session_its_settings(spark, scratch):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows = spark.range(10).selectExpr("id", "0L AS version", "id % 3 AS block")
    merge_keyed(spark, rows, f"{scratch}/t", ["id"], ["version"], "block")
    stored = spark.read.parquet(f"{scratch}/t")
    stage_and_replace(stored.where("block = 1").selectExpr("id", "version + 1 AS version", "block"), f"{scratch}/t", ["block"])
    found = {(r["id"], r["version"], r["block"]) for r in spark.read.parquet(f"{scratch}/t").collect()}
    assert found == {(i, int(i % 3 == 1), i % 3) for i in range(10)}
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_marts_hold_only_what_their_tables_need(spark, small_dir):
    lines = silver.enrich(silver.flatten(open_lines(spark, small_dir)))
    with gold.held_for(lines, [gold.STATUS]) as held:
        assert set(held.columns) == {"SalesOrderID", "SalesOrderDetailID", "Status", "StatusDescription", "PersonType", "OrderTime",
                                     "batch_id"}


def test_erasure_leaves_rows_where_they_are(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "CustomerID bigint, LastName string")
        erased = erasure.erase(rows, spark.createDataFrame([(2,)], "CustomerID bigint"))
        assert "hashpartitioning" not in erased._jdf.queryExecution().toString()
        assert {tuple(row) for row in erased.collect()} == {(1, "a"), (2, None), (None, "c")}
    finally:
        spark.conf.set(threshold, before)


def test_marts_read_documents_of_first_lines_alone(spark, small_dir):
    lines = silver.enrich_unread(open_lines(spark, small_dir))
    assert _shuffles(silver.split(lines)["B2B"], "Demographics") == 1
    rows = {seg: next(s for s in gold.MARTS[seg] if s.name == "Dim_Customer").build(part) for seg, part in silver.split(lines).items()}
    read = silver.split(silver.enrich(silver.flatten(open_lines(spark, small_dir))))
    for seg, part in read.items():
        expected = next(s for s in gold.MARTS[seg] if s.name == "Dim_Customer").build(part)
        assert sorted(map(str, rows[seg].collect())) == sorted(map(str, expected.collect()))
