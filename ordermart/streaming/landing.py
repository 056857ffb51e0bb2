"""Streaming jobs that follow the landing folder as extract runs arrive.

Every job reads the landed Parquet files as a file stream with the declared
extract schema and keeps its state in tables or a checkpoint in the shared
folder, so a restart resumes where the last committed micro-batch ended.
Keyed tables are maintained with :func:`ordermart.sources.tables.merge_keyed`
inside ``foreachBatch``; its merges are idempotent, so replaying a
micro-batch after a failure changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import MONEY, round_money
from ordermart.functions.recode import recode
from ordermart.operators.merge import insert_missing
from ordermart.operators.versions import latest_per_key, side_by_side
from ordermart.plans.bronze import BLOCK, DEFAULT_BLOCK_SIZE, block_of, read_bronze
from ordermart.rules import LINE_KEY, STATUS_LABELS, UNKNOWN, VERSION_ORDER
from ordermart.session import new_run_dir
from ordermart.sources.extract import EXTRACT_SCHEMA
from ordermart.sources.tables import (
    COMPLETE, append, has_mark, merge_keyed, publish_leftovers, read_table, set_mark, table_exists,
)


def landing_stream(spark: SparkSession, landing_dir: str, file_glob: str = None,
                   max_files_per_trigger: int = None) -> DataFrame:
    """The landed extract files of ``landing_dir`` as a stream, in arrival order."""
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _run(query_writer, checkpoint: str):
    query = query_writer.option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def start_bronze_upsert(stream: DataFrame, bronze_path: str, checkpoint: str,
                        block_size: int = DEFAULT_BLOCK_SIZE):
    """Upsert every micro-batch into bronze by line key; returns the started query."""
    spark = stream.sparkSession

    def upsert(batch: DataFrame, epoch: int):
        rows = batch.withColumn(BLOCK, block_of(block_size))
        merge_keyed(spark, rows, bronze_path, LINE_KEY, VERSION_ORDER, BLOCK)

    return stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).start()


def stream_bronze_upsert(spark: SparkSession, landing_dir: str, root: str, file_glob: str = None,
                         max_files_per_trigger: int = None) -> DataFrame:
    """Process all landed files into bronze and return bronze."""
    bronze = f"{root}/bronze"
    query = start_bronze_upsert(landing_stream(spark, landing_dir, file_glob, max_files_per_trigger),
                                bronze, f"{root}/_checkpoints/bronze")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_bronze(spark, bronze)


RUN_BLOCK = "run_block"
RUNS_PER_BLOCK = 30


def without_copies(rows: DataFrame) -> DataFrame:
    """Each ``extract_seq`` once; copies are alike in every column, so they lie together by order."""
    return side_by_side(rows, LINE_KEY[0]).dropDuplicates([LINE_KEY[0], "extract_seq"])


def stream_dedup_copies(spark: SparkSession, landing_dir: str, root: str, file_glob: str = None,
                        max_files_per_trigger: int = None) -> DataFrame:
    """Every landed row once: exact re-delivered copies share ``extract_seq``.

    Rows are appended to a table partitioned by blocks of runs, unless it has
    their ``extract_seq`` already.  Copies arrive in the same run, so only the
    blocks of a micro-batch's runs are read, and however late an older run
    arrives, none of its rows is lost.
    """
    sink = f"{root}/deduplicated"

    def add(batch: DataFrame, epoch: int):
        rows = without_copies(batch).withColumn(
            RUN_BLOCK, F.floor(F.col("batch_id") / RUNS_PER_BLOCK).cast("long"))
        if table_exists(spark, sink):
            blocks = [r[0] for r in rows.select(RUN_BLOCK).distinct().collect()]
            seen = read_table(spark, sink).where(F.col(RUN_BLOCK).isin(blocks))
            rows = insert_missing(seen, rows, ["extract_seq"])
        append(rows, sink, [RUN_BLOCK])

    _run(landing_stream(spark, landing_dir, file_glob, max_files_per_trigger).writeStream.foreachBatch(add),
         f"{root}/_checkpoints/dedup")
    return read_table(spark, sink).select(*EXTRACT_SCHEMA.fieldNames())


def stream_order_status(spark: SparkSession, landing_dir: str, root: str, file_glob: str = None,
                        max_files_per_trigger: int = None, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Keep one row per order with the status of its latest line version."""
    table = f"{root}/order_status"

    def update(batch: DataFrame, epoch: int):
        rows = batch.select("SalesOrderID", "Status", "ShipDate", *VERSION_ORDER).withColumn(
            BLOCK, block_of(block_size)
        )
        merge_keyed(spark, rows, table, ["SalesOrderID"], VERSION_ORDER, BLOCK)

    writer = landing_stream(spark, landing_dir, file_glob, max_files_per_trigger).writeStream.foreachBatch(update)
    _run(writer, f"{root}/_checkpoints/status")
    return read_table(spark, table).select(
        "SalesOrderID", "Status", recode(F.col("Status"), STATUS_LABELS, UNKNOWN).alias("StatusDescription"),
        F.to_date("ShipDate").alias("ShipDate"), F.col("batch_id").alias("last_batch"),
    )


def stream_late_line_alerts(spark: SparkSession, landing_dir: str, root: str, max_lag_days: int = 30,
                            file_glob: str = None, max_files_per_trigger: int = None,
                            block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Append one alert per line whose first delivery came more than ``max_lag_days`` after its order date.

    A keyed table remembers each line's first delivery (lowest batch_id, then
    highest extract_seq).  Alerts are decided once everything that has landed is
    read, for until then an earlier run may still turn up; a line is alerted
    once, and never again for later versions or copies.
    """
    first_seen = f"{root}/first_delivery"
    alerts = f"{root}/alerts"

    def update(batch: DataFrame, epoch: int):
        rows = batch.select(*LINE_KEY, "batch_id", (-F.col("extract_seq")).alias("_neg_seq"),
                            "OrderDate", "ExtractedAt").withColumn(BLOCK, block_of(block_size))
        merge_keyed(spark, rows, first_seen, LINE_KEY, ["batch_id", "_neg_seq"], BLOCK, pick_lowest=True)

    writer = landing_stream(spark, landing_dir, file_glob, max_files_per_trigger).writeStream.foreachBatch(update)
    _run(writer, f"{root}/_checkpoints/alerts")
    if table_exists(spark, first_seen):
        firsts = read_table(spark, first_seen).select(
            *LINE_KEY, F.to_date("OrderDate").alias("order_date"), F.to_date("ExtractedAt").alias("first_extracted")
        ).withColumn("lag_days", F.datediff("first_extracted", "order_date"))
        late = firsts.where(F.col("lag_days") > max_lag_days)
        if table_exists(spark, alerts):
            late = insert_missing(read_table(spark, alerts), late, LINE_KEY)
        append(late, alerts)
    if not table_exists(spark, alerts):
        return spark.createDataFrame([], "SalesOrderID bigint, SalesOrderDetailID bigint, order_date date, "
                                         "first_extracted date, lag_days int")
    return read_table(spark, alerts)


def stream_daily_revenue(spark: SparkSession, landing_dir: str, root: str, file_glob: str = None,
                         max_files_per_trigger: int = None, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Revenue and line count per order day, kept current as lines and corrections arrive.

    Each micro-batch compares the winning new versions with the stored current
    version of each line and appends signed deltas (minus the old day's
    contribution, plus the new one) under its epoch; the result sums the
    deltas per day.  Deltas of an epoch are written before the line state
    moves, and an epoch whose deltas exist is never recomputed, so a replay
    neither loses nor doubles a correction.
    """
    state = f"{root}/current_lines"
    deltas = f"{root}/revenue_deltas"

    def update(batch: DataFrame, epoch: int):
        epoch_path = f"{deltas}/epoch={epoch}"
        newest = latest_per_key(batch, LINE_KEY, VERSION_ORDER).select(
            *LINE_KEY, *VERSION_ORDER, F.to_date("OrderDate").alias("order_date"),
            round_money(F.col("LineTotal")).alias("revenue"),
        ).withColumn(BLOCK, block_of(block_size))
        if not has_mark(spark, epoch_path, COMPLETE):
            publish_leftovers(spark, state, [BLOCK])
            if table_exists(spark, state):
                blocks = [r[0] for r in newest.select(BLOCK).distinct().collect()]
                old = read_table(spark, state).where(F.col(BLOCK).isin(blocks)).select(
                    *LINE_KEY, *[F.col(c).alias(f"_old_{c}") for c in [*VERSION_ORDER, "order_date", "revenue"]]
                )
                paired = newest.join(old, LINE_KEY, "left")
            else:
                types = {"batch_id": "bigint", "extract_seq": "bigint", "order_date": "date",
                         "revenue": "decimal(38,2)"}
                paired = newest.select("*", *[F.lit(None).cast(t).alias(f"_old_{c}") for c, t in types.items()])
            wins = F.col("_old_batch_id").isNull() | (
                F.struct(*VERSION_ORDER) > F.struct(*[F.col(f"_old_{c}") for c in VERSION_ORDER])
            )
            winners = paired.where(wins)
            plus = winners.select("order_date", "revenue", F.lit(1).alias("lines"))
            minus = winners.where(F.col("_old_batch_id").isNotNull()).select(
                F.col("_old_order_date").alias("order_date"), (-F.col("_old_revenue")).alias("revenue"),
                F.lit(-1).alias("lines"),
            )
            plus.unionByName(minus).groupBy("order_date").agg(
                F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("lines").cast("long").alias("lines")
            ).write.mode("overwrite").parquet(epoch_path)
            set_mark(spark, epoch_path, COMPLETE)
        merge_keyed(spark, newest, state, LINE_KEY, VERSION_ORDER, BLOCK)

    writer = landing_stream(spark, landing_dir, file_glob, max_files_per_trigger).writeStream.foreachBatch(update)
    _run(writer, f"{root}/_checkpoints/daily")
    totals = read_table(spark, deltas).groupBy("order_date").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("lines").cast("long").alias("lines")
    )
    return totals.where(F.col("lines") > 0)


# --- queries over a source folder ------------------------------------------------------

def landed_extract(source_dir: str) -> str:
    """The extract table in a folder, whether it is one file or a folder of files."""
    return f"{source_dir.rstrip('/')}/order_extract.parquet*"


LINE_VERSION_COLUMNS = [
    "SalesOrderID", "SalesOrderDetailID", "batch_id", "extract_seq", "ExtractedAt",
    "RevisionNumber", "Status", "OrderQty", "LineTotal",
]


def run_stream_bronze_upsert(spark, source_dir):
    root = new_run_dir(spark, "stream_bronze")
    return stream_bronze_upsert(spark, landed_extract(source_dir), root).select(*LINE_VERSION_COLUMNS)


def run_stream_dedup_copies(spark, source_dir):
    root = new_run_dir(spark, "stream_dedup")
    return stream_dedup_copies(spark, landed_extract(source_dir), root).select(
        "extract_seq", "batch_id", *[c for c in LINE_VERSION_COLUMNS if c not in ("extract_seq", "batch_id")]
    )


def run_stream_order_status_latest(spark, source_dir):
    return stream_order_status(spark, landed_extract(source_dir), new_run_dir(spark, "stream_status"))


def run_stream_late_line_alerts(spark, source_dir):
    return stream_late_line_alerts(spark, landed_extract(source_dir), new_run_dir(spark, "stream_alerts"))


def run_stream_daily_revenue(spark, source_dir):
    return stream_daily_revenue(spark, landed_extract(source_dir), new_run_dir(spark, "stream_daily"))
