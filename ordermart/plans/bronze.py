"""Bronze: the last delivered version of every order line, maintained by upsert.

Bronze is a Parquet table partitioned by ``order_block`` (SalesOrderID divided
by a block size).  Orders arrive roughly in id order and corrections touch
recent orders, so a run touches few blocks; only those are rewritten, with
Spark's dynamic partition overwrite.  Untouched blocks are never read.

One ingest opens the landed files that no earlier one has applied in full,
checks each of them, and applies every run that the log of runs lacks:

1. merge the pending rows with the bronze rows of the blocks they touch,
   keeping per line key the highest (batch_id, extract_seq), and write the
   merged blocks to a staging folder;
2. replace those blocks in bronze from the staging copy
   (:func:`ordermart.sources.tables.merge_keyed` does both);
3. record the runs with the blocks they touched, then the files (``_runs`` and
   ``_files`` inside the table folder, which table readers skip).  Later
   layers follow the log of runs to renew only what changed.

The merge keeps the highest version whichever side it is on, so it is
commutative and idempotent: applying runs one at a time, all at once, again,
or after a stop between any two steps gives the same rows.  A complete
staging copy left by a stopped ingest is published before anything else is
merged, so a stop inside step 2 loses nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.rules import LINE_KEY, VERSION_ORDER
from ordermart.session import new_run_dir
from ordermart.sources.extract import EXTRACT_SCHEMA, check_landed_schema, landed_files, read_extract, table_path
from ordermart.sources.tables import append, merge_keyed, read_table, table_exists

BLOCK = "order_block"
DEFAULT_BLOCK_SIZE = 1_000_000
RUNS_LOG, FILES_LOG = "_runs", "_files"


def block_of(block_size: int) -> F.Column:
    return F.floor(F.col("SalesOrderID") / F.lit(block_size)).cast("long")


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze rows with exactly the extract's columns."""
    return read_table(spark, bronze_path).select(*EXTRACT_SCHEMA.fieldNames())


def logged(spark: SparkSession, log: str, *columns: str) -> set:
    """The distinct entries of a log table; none where it does not exist."""
    if not table_exists(spark, log):
        return set()
    return {row[0] if len(columns) == 1 else tuple(row) for row in read_table(spark, log).select(*columns).distinct().collect()}


def changes_since(spark: SparkSession, bronze_path: str, runs: set) -> tuple:
    """(runs that bronze has beyond ``runs``, the blocks they touched), both sorted."""
    new = [(run, block) for run, block in logged(spark, f"{bronze_path}/{RUNS_LOG}", "batch_id", BLOCK) if run not in runs]
    return sorted({run for run, _ in new}), sorted({block for _, block in new})


def ingest(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    upto_batch: int = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> list:
    """Upsert every landed run not yet applied (up to ``upto_batch``) into bronze.

    Creates bronze on the first run.  Returns the batch ids applied now.
    """
    known = logged(spark, f"{bronze_path}/{FILES_LOG}", "file")
    files = [file for file in landed_files(spark, landing_path) if file not in known]
    if not files:
        return []
    check_landed_schema(spark, files)
    landing = read_extract(spark, *files)
    if upto_batch is not None:
        landing = landing.where(F.col("batch_id") <= F.lit(upto_batch))
    done = logged(spark, f"{bronze_path}/{RUNS_LOG}", "batch_id")
    if done:
        landing = landing.where(~F.col("batch_id").isin(list(done)))
    pending = landing.withColumn(BLOCK, block_of(block_size))
    # One small row per landed run and block.
    touched = [tuple(row) for row in pending.select("batch_id", BLOCK).distinct().collect()]
    if touched:
        merge_keyed(spark, pending, bronze_path, LINE_KEY, VERSION_ORDER, BLOCK)
        runs = spark.createDataFrame(touched, f"batch_id bigint, {BLOCK} bigint").withColumn("applied_at", F.current_timestamp())
        append(runs.coalesce(1), f"{bronze_path}/{RUNS_LOG}")
    if upto_batch is None:
        append(spark.createDataFrame([(file,) for file in files], "file string").coalesce(1), f"{bronze_path}/{FILES_LOG}")
    return sorted({run for run, _ in touched})


def block_files(spark: SparkSession, bronze_path: str) -> DataFrame:
    """(order_block, files, bytes, rows) of every block of bronze; no column is read."""
    rows = read_table(spark, bronze_path).select(BLOCK, "_metadata.file_path", "_metadata.file_size")
    files = rows.groupBy(BLOCK, "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(BLOCK).agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"), F.sum("rows").alias("rows"))


def compaction_report(spark: SparkSession, landing_path: str, bronze_path: str, block_size: int = DEFAULT_BLOCK_SIZE,
                      upto_batch: int = None) -> DataFrame:
    """Ingest what is pending and compare every block's files, bytes and rows before and after.

    A block is ``rewritten`` in full when a run touches it.  Blocks that grow by
    few rows each time they are rewritten are too large; many blocks of one
    small file each are too small.
    """
    counts = ["files", "bytes", "rows"]
    kind = f"{BLOCK} bigint, files bigint, bytes bigint, rows bigint"
    before = [tuple(row) for row in block_files(spark, bronze_path).collect()] if table_exists(spark, bronze_path) else []
    runs = ingest(spark, landing_path, bronze_path, upto_batch, block_size)
    touched = {block for run, block in logged(spark, f"{bronze_path}/{RUNS_LOG}", "batch_id", BLOCK) if run in set(runs)}
    old = spark.createDataFrame(before, kind).withColumnsRenamed({c: f"{c}_before" for c in counts})
    new = block_files(spark, bronze_path).withColumnsRenamed({c: f"{c}_after" for c in counts})
    report = new.join(old, BLOCK, "left").fillna(0, [f"{c}_before" for c in counts])
    return report.select(
        BLOCK, *[f"{c}_{when}" for c in counts for when in ("before", "after")],
        F.col(BLOCK).isin(list(touched)).alias("rewritten"), (F.col("bytes_after") / F.col("files_after")).alias("bytes_per_file"))


LINE_VERSION_COLUMNS = [
    "SalesOrderID", "SalesOrderDetailID", "batch_id", "extract_seq", "ExtractedAt",
    "RevisionNumber", "Status", "OrderQty", "LineTotal",
]


def run_bronze_ingest(spark, source_dir):
    """Ingest every run of the extract into a fresh bronze table and read it back."""
    bronze = new_run_dir(spark, "bronze_ingest") + "/bronze"
    ingest(spark, table_path(source_dir, "order_extract"), bronze)
    return read_bronze(spark, bronze).select(*LINE_VERSION_COLUMNS)


def median_batch(landing: DataFrame) -> int:
    """The median distinct batch id (the lower middle one for an even count)."""
    runs = landing.select("batch_id").distinct()
    return runs.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)").first()[0]


def run_bronze_as_of_batch(spark, source_dir, batch_id: int = None):
    """Bronze as of a batch (the median run by default), a restart or backfill point."""
    landing = table_path(source_dir, "order_extract")
    upto = batch_id if batch_id is not None else median_batch(read_extract(spark, landing))
    bronze = new_run_dir(spark, "bronze_as_of") + "/bronze"
    ingest(spark, landing, bronze, upto_batch=upto)
    return read_bronze(spark, bronze).select(*LINE_VERSION_COLUMNS)


REPORT_BLOCK_SIZE = 1000


def run_bronze_compaction_report(spark, source_dir):
    """Blocks of a thousand orders before and after the later half of the runs is ingested."""
    landing = table_path(source_dir, "order_extract")
    bronze = new_run_dir(spark, "bronze_compaction") + "/bronze"
    ingest(spark, landing, bronze, median_batch(read_extract(spark, landing)), REPORT_BLOCK_SIZE)
    return compaction_report(spark, landing, bronze, REPORT_BLOCK_SIZE)
