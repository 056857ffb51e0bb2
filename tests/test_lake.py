"""The stored lake as a whole: names, daily loads, restatement, erasure, landed files, and stops in between."""

import glob

import duckdb
import pytest
from pyspark.sql import functions as F

from ordermart.plans import bronze, catalog, erasure, gold, refresh, silver
from ordermart.rules import LINE_KEY
from ordermart.sources import tables
from ordermart.sources.extract import read_source


def _rows(df):
    return sorted(map(repr, df.collect()))


def _gold(spark, paths):
    return {name: _rows(spark.read.parquet(path)) for name, path in paths.items() if "." in name}


def _counts(spark, paths):
    return {name: spark.read.parquet(path).count() for name, path in paths.items()}


class Stop(Exception):
    """Stands for a driver that is lost."""


def _stop(*_, **__):
    raise Stop


def test_a_table_whose_columns_changed_keeps_its_name(spark, scratch):
    for columns in (["a"], ["a", "b"]):
        rows = spark.range(3).select(*[F.col("id").alias(c) for c in columns])
        tables.overwrite(rows, f"{scratch}/t", replace_schema=True)
        name = catalog.publish(spark, {"t": f"{scratch}/t"}, "changing_" + scratch.rsplit("-", 1)[-1].lower())["t"]
        assert spark.table(name).columns == columns and spark.table(name).count() == 3


def test_a_load_looks_for_keys_only_in_the_blocks_it_has_lines_of(spark, small_dir, scratch, monkeypatch):
    extract = read_source(spark, small_dir, "order_extract")
    segment = silver.split(silver.enrich(silver.flatten(extract.dropDuplicates(LINE_KEY), documents=False)))["B2B"]
    spec = gold.MARTS["B2B"][-1]
    gold.load_table(spark, segment, scratch, spec, block_size=20)
    plans = []
    append = gold.append
    monkeypatch.setattr(gold, "append", lambda df, *a: (plans.append(df._jdf.queryExecution().executedPlan().toString()), append(df, *a)))
    first = segment.agg(F.min("SalesOrderID")).first()[0]
    path = gold.load_table(spark, segment.where(F.col("SalesOrderID") == first), scratch, spec, block_size=20)
    scan = next(line for line in plans[0].splitlines() if "FileScan parquet" in line and "order_block" in line)
    assert str(first // 20) in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert spark.read.parquet(path).count() == segment.count()


def test_compaction_report_adds_up(spark, small_dir):
    report = bronze.run_bronze_compaction_report(spark, small_dir).collect()
    lines = read_source(spark, small_dir, "order_extract").select(*LINE_KEY).distinct().count()
    assert sum(r["rows_after"] for r in report) == lines > sum(r["rows_before"] for r in report) > 0
    assert all(r["files_after"] >= 1 and r["bytes_after"] > 0 for r in report)


def test_blocks_without_rows_are_emptied(spark, scratch):
    rows = spark.range(10).selectExpr("id", "id % 3 as block")
    tables.replace_partitions(rows, f"{scratch}/t", "block", [0, 1, 2])
    tables.replace_partitions(rows.where("block = 0 and id > 0"), f"{scratch}/t", "block", [0, 1])
    assert _rows(spark.read.parquet(f"{scratch}/t")) == _rows(rows.where("block = 2 or block = 0 and id > 0"))
