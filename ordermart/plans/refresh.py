"""The refresh: landed extract to bronze, silver and both star schemas.

:func:`refresh` runs the steps in order in one Spark application; each step
starts only when the previous one finished.  Bronze logs which blocks of orders
each run touched.  Silver and gold are renewed for these blocks alone, and a log
of their own says which runs they have; it is written last, so that a stopped
run started again ends in the same state and a rerun changes nothing.

:func:`refresh_daily` gives the tables that one refresh after every landed run
would give, however many runs are pending.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.merge import key_condition
from ordermart.operators.versions import latest_per_key, side_by_side
from ordermart.plans.bronze import BLOCK, changes_since, ingest, logged
from ordermart.plans.gold import FACT_REFERENCES, MARTS, held_for, load_mart, load_table, read_mart_table
from ordermart.plans.lines import open_lines
from ordermart.plans.silver import enrich_unread, silver_paths, split, write_silver
from ordermart.rules import B2B, B2C, DEFAULT_COMPANY, LINE_KEY
from ordermart.session import new_run_dir
from ordermart.sources.extract import read_extract, table_path
from ordermart.sources.tables import append, read_partitions, read_table

MART_FOLDERS = {B2C: "gold_b2c", B2B: "gold_b2b"}


def mart_root(root: str, segment: str) -> str:
    return f"{root}/{MART_FOLDERS[segment]}"


REFRESHED = "refreshed_runs"


def table_paths(root: str) -> dict:
    """Where the eighteen stored tables are, as {table name: path}."""
    silver = silver_paths(root)
    tables = {"bronze": f"{root}/bronze", "silver_flat": silver["flat"], "silver_b2c": silver[B2C], "silver_b2b": silver[B2B]}
    return tables | {f"{seg.lower()}.{spec.name}": f"{mart_root(root, seg)}/{spec.name}" for seg in MARTS for spec in MARTS[seg]}


def versions_by_run(landing: DataFrame) -> DataFrame:
    """Every line's version in each run that delivered it."""
    return latest_per_key(side_by_side(landing, LINE_KEY[0]), [*LINE_KEY, "batch_id"], ["extract_seq"])


def load_marts(spark: SparkSession, enriched: DataFrame, root: str, segments=(B2C, B2B), only: list = None, by_run: bool = False) -> dict:
    """Load the segments' marts from enriched lines, which are worked out once for all of them; returns {segment: {table name: path}}."""
    if len(segments) == 1:
        return {seg: load_mart(spark, split(enriched)[seg], mart_root(root, seg), MARTS[seg], only, by_run) for seg in segments}
    specs = {seg: [spec for spec in MARTS[seg] if only is None or spec.name in only] for seg in segments}
    with held_for(enriched, [spec for seg in segments for spec in specs[seg]]) as lines:
        parts = split(lines)
        return {seg: {spec.name: load_table(spark, parts[seg], mart_root(root, seg), spec, by_run) for spec in specs[seg]}
                for seg in segments}


def refresh(spark: SparkSession, landing_path: str, root: str, company: str = DEFAULT_COMPANY, upto_batch: int = None,
            by_run: bool = False) -> dict:
    """Bronze upsert, silver, consumer mart, business mart; returns {table name: path}.

    The marts take new members from the lines as they are after all pending
    runs.  With ``by_run`` they take them from each run in turn.
    """
    tables = table_paths(root)
    ingest(spark, landing_path, tables["bronze"], upto_batch=upto_batch)
    runs, blocks = changes_since(spark, tables["bronze"], logged(spark, f"{root}/{REFRESHED}", "batch_id"))
    if not runs:
        return tables
    silver = write_silver(spark, read_table(spark, tables["bronze"]), root, company, blocks)
    if by_run:
        versions = versions_by_run(read_extract(spark, landing_path).where(F.col("batch_id").isin(runs)))
        load_marts(spark, enrich_unread(versions, company), root, by_run=True)
    else:
        for seg, specs in MARTS.items():
            load_mart(spark, read_partitions(spark, silver[seg], BLOCK, blocks), mart_root(root, seg), specs)
    append(spark.createDataFrame([(run,) for run in runs], "batch_id bigint").coalesce(1), f"{root}/{REFRESHED}")
    return tables


def refresh_daily(spark: SparkSession, landing_path: str, root: str, company: str = DEFAULT_COMPANY, upto_batch: int = None) -> dict:
    """What one refresh per landed run, in ascending batch_id order, leaves; returns {table name: path}.

    A mart's row never changes once loaded, so it holds its key's values in the
    first run that had the key in this segment.  That run is found for all keys
    in one pass over the pending runs' versions.
    """
    return refresh(spark, landing_path, root, company, upto_batch, by_run=True)


def table_counts(spark: SparkSession, tables: dict) -> DataFrame:
    """One row per stored table with its row count (read back from storage)."""
    counts = [
        read_table(spark, path).select(F.lit(name).alias("table_name"), F.lit(1).alias("_one"))
        .groupBy("table_name").agg(F.count("_one").alias("row_count"))
        for name, path in tables.items()
    ]
    empty = [spark.createDataFrame([(name, 0)], "table_name string, row_count bigint") for name in tables]
    # An empty table has no group above, so each count is unioned with a zero and summed.
    return reduce(DataFrame.unionByName, counts + empty).groupBy("table_name").agg(
        F.sum("row_count").cast("long").alias("row_count")
    )


def run_mart_refresh(spark, source_dir):
    root = new_run_dir(spark, "mart_refresh")
    return table_counts(spark, refresh(spark, table_path(source_dir, "order_extract"), root))


def build_marts(spark: SparkSession, source_dir: str, root: str, segments=(B2C, B2B), only: str = None) -> dict:
    """Load the segments' star schemas, or one table of each, from the folder's current lines."""
    return load_marts(spark, enrich_unread(open_lines(spark, source_dir)), root, segments, only and [only])


def _mart_load(spark, source_dir, segment):
    root = new_run_dir(spark, f"gold_{segment.lower()}_load")
    return table_counts(spark, build_marts(spark, source_dir, root, (segment,))[segment])


def run_gold_b2c_load(spark, source_dir):
    return _mart_load(spark, source_dir, B2C)


def run_gold_b2b_load(spark, source_dir):
    return _mart_load(spark, source_dir, B2B)


def _dimension(spark, source_dir, name, segments=(B2C, B2B)):
    """Load one table in each segment's mart and return its rows with a segment column."""
    marts = build_marts(spark, source_dir, new_run_dir(spark, name.lower()), segments, name)
    specs = {seg: next(spec for spec in MARTS[seg] if spec.name == name) for seg in segments}
    parts = [read_mart_table(spark, marts[seg][name], spec).select(F.lit(seg).alias("segment"), "*") for seg, spec in specs.items()]
    return reduce(DataFrame.unionByName, parts)


def run_dim_order_detail(spark, source_dir):
    return _dimension(spark, source_dir, "Dim_SalesOrderDetail")


def run_dim_status(spark, source_dir):
    return _dimension(spark, source_dir, "Dim_Status")


def run_dim_product(spark, source_dir):
    return _dimension(spark, source_dir, "Dim_Product")


def run_dim_territory(spark, source_dir):
    return _dimension(spark, source_dir, "Dim_Territory")


def run_dim_date(spark, source_dir):
    return _dimension(spark, source_dir, "Dim_Date")


def run_dim_customer_b2c(spark, source_dir):
    return _dimension(spark, source_dir, "Dim_Customer", segments=(B2C,)).drop("segment")


def run_dim_customer_b2b(spark, source_dir):
    return _dimension(spark, source_dir, "Dim_Customer", segments=(B2B,)).drop("segment")


def _fact(spark, source_dir, segment):
    name = MARTS[segment][-1].name
    return _dimension(spark, source_dir, name, (segment,)).drop("segment")


def run_fact_sales_b2c(spark, source_dir):
    return _fact(spark, source_dir, B2C)


def run_fact_sales_b2b(spark, source_dir):
    return _fact(spark, source_dir, B2B)


def integrity(spark: SparkSession, marts: dict) -> DataFrame:
    """Per segment and dimension: fact rows and fact rows whose key has no dimension row."""
    rows = []
    for seg, paths in marts.items():
        fact = read_table(spark, paths[MARTS[seg][-1].name])
        for dim, (fact_keys, dim_keys) in FACT_REFERENCES.items():
            members = read_table(spark, paths[dim]).select(*dim_keys)
            keys = fact.select(*fact_keys)
            missing = keys.join(members, key_condition(keys, members, fact_keys, True), "left_anti")
            rows.append(
                fact.agg(F.count(F.lit(1)).alias("fact_rows")).crossJoin(
                    missing.agg(F.count(F.lit(1)).alias("unmatched"))
                ).select(F.lit(seg).alias("segment"), F.lit(dim).alias("dimension"), "fact_rows", "unmatched")
            )
    return reduce(DataFrame.unionByName, rows)


def run_mart_integrity_check(spark, source_dir):
    return integrity(spark, build_marts(spark, source_dir, new_run_dir(spark, "mart_integrity")))


# --- daily refresh --------------------------------------------------------------------


def stored_facts(spark: SparkSession, root: str) -> DataFrame:
    """Both fact tables of a refreshed lake with their segment."""
    parts = [read_mart_table(spark, f"{mart_root(root, seg)}/{specs[-1].name}", specs[-1]).select(F.lit(seg).alias("segment"), "*")
             for seg, specs in MARTS.items()]
    return reduce(DataFrame.unionByName, parts)


def run_mart_refresh_daily(spark, source_dir):
    """Both facts after a daily refresh over every run of the extract."""
    root = new_run_dir(spark, "mart_refresh_daily")
    refresh_daily(spark, table_path(source_dir, "order_extract"), root)
    return stored_facts(spark, root)
