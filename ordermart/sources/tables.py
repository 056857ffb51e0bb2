"""Parquet tables addressed by path.

Tables live in a shared folder rather than a session catalog, so any later
session or cluster can open them.  Appends add files and never rewrite
existing ones; overwrites check the schema first unless told to replace it.
Files are compressed with Zstandard, which takes about half the space of Spark's
default for lines that repeat their customer's documents.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.operators.versions import enough_tasks, latest_per_key


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a stored table, or several of the same schema as one."""
    return spark.read.parquet(*paths)


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Create an empty typed table unless one exists; returns True when it was created."""
    if table_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return True


COMPRESSION = "zstd"
BYTES_PER_READ = "spark.sql.files.maxPartitionBytes"
SORTED_BYTES = 8 << 20


@contextmanager
def _short_reads(spark: SparkSession, partition_by) -> Iterator[None]:
    """Let each task read little of a stored table while partitions are written.

    Such a write sorts whole rows, which take some fifty times the space of
    their compressed files; more of them than fit in memory would go to disk.
    """
    before = spark.conf.get(BYTES_PER_READ)
    if partition_by:
        spark.conf.set(BYTES_PER_READ, str(SORTED_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BYTES_PER_READ, before)


def _write(df: DataFrame, path: str, mode: str, partition_by=(), **options: str) -> None:
    with _short_reads(df.sparkSession, partition_by):
        df.write.mode(mode).options(compression=COMPRESSION, **options).partitionBy(*partition_by).parquet(path)


def append(df: DataFrame, path: str, partition_by=()) -> None:
    """Add ``df`` as new files; existing files are never touched."""
    _write(df, path, "append", partition_by)


class SchemaMismatch(ValueError):
    """Raised when rows would change a table's schema without permission."""


def overwrite(df: DataFrame, path: str, replace_schema: bool = False, partition_by=()) -> None:
    """Replace every row of a table.

    Without ``replace_schema`` the new rows must have the table's columns and
    types; a new, missing or retyped column raises :class:`SchemaMismatch` and
    leaves the old rows in place.  ``df`` must not read ``path`` itself.
    """
    if not replace_schema:
        refuse_other_schema(df, path, partition_by)
    _write(df, path, "overwrite", partition_by)


def refuse_other_schema(df: DataFrame, path: str, partition_by=()) -> None:
    """Raise :class:`SchemaMismatch` unless ``df`` has the columns and types of the table, if there is one."""
    if table_exists(df.sparkSession, path):
        current, incoming = (
            [(f.name, f.dataType) for f in schema if f.name not in partition_by]
            for schema in (read_table(df.sparkSession, path).schema, df.schema)
        )
        if current != incoming:
            raise SchemaMismatch(f"rows for {path} do not match its schema: {incoming} vs {current}")


def overwrite_partitions(df: DataFrame, path: str, partition_by: list) -> None:
    """Replace only the partitions that ``df`` holds rows for (dynamic partition overwrite); without partitions, the table."""
    _write(df, path, "overwrite", partition_by, partitionOverwriteMode="dynamic")


def read_partitions(spark: SparkSession, path: str, column: str, values: list) -> DataFrame:
    """The rows of some partitions; a table without any partition yet has none."""
    table = read_table(spark, path)
    return table.where(F.col(column).isin(values)) if column in table.columns else table.where("false")


def replace_partitions(df: DataFrame, path: str, column: str, values: list) -> None:
    """Make ``df`` the whole content of the partitions named by ``values``, also of those it has no rows for."""
    spark = df.sparkSession
    schema = StructType([f for f in df.schema if f.name != column])
    ensure_table(spark, path, schema)
    overwrite_partitions(df, path, [column])
    filled = {row[0] for row in df.select(column).distinct().collect()}
    empty_partitions(spark, path, column, set(values) - filled)


def empty_partitions(spark: SparkSession, path: str, column: str, values) -> None:
    """Overwrite the partitions named by ``values``, where they exist, with no rows."""
    schema = StructType([f for f in read_table(spark, path).schema if f.name != column])
    files, _ = _hadoop(spark, path)
    for value in values:
        folder = f"{path}/{column}={value}"
        if files.exists(spark._jvm.org.apache.hadoop.fs.Path(folder)):
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, cast to its types, in its order."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema])


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder the caller created itself in the same run (a staging copy)."""
    files, hadoop_path = _hadoop(spark, path)
    files.delete(hadoop_path, True)


def _hadoop(spark: SparkSession, path: str) -> tuple:
    """The file system of a path and the path as it names it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def location(spark: SparkSession, path: str) -> str:
    """A path in full, with its file system."""
    files, hadoop_path = _hadoop(spark, path)
    return files.makeQualified(hadoop_path).toString()


def set_mark(spark: SparkSession, folder: str, mark: str) -> None:
    """Put an empty file named ``mark`` into a table folder; readers skip names that start with ``_``."""
    files, path = _hadoop(spark, f"{folder}/{mark}")
    files.create(path, True).close()


def has_mark(spark: SparkSession, folder: str, mark: str) -> bool:
    files, path = _hadoop(spark, f"{folder}/{mark}")
    return files.exists(path)


def folders(spark: SparkSession, path: str) -> list:
    """The folders and files directly below a path, if it exists."""
    files, hadoop_path = _hadoop(spark, path)
    return [f"{path}/{s.getPath().getName()}" for s in files.listStatus(hadoop_path)] if files.exists(hadoop_path) else []


COMPLETE, EMPTIED = "_COMPLETE", "_EMPTIED"


def publish_leftovers(spark: SparkSession, path: str, partition_by: list) -> int:
    """Finish what stopped merges of a table left behind; returns how many staged copies were published.

    A staged copy that was written in full is published.  One that was not is
    ignored: its merge never touched the table, and will run again.  Either way
    the copy's rows are then overwritten with none, so that no stop leaves old
    rows on disk.
    """
    done = 0
    for folder in folders(spark, f"{path}_staging"):
        if has_mark(spark, folder, EMPTIED):
            continue
        if has_mark(spark, folder, COMPLETE):
            overwrite_partitions(read_table(spark, folder), path, partition_by)
            done += 1
        spark.createDataFrame([], "emptied boolean").write.mode("overwrite").parquet(folder)
        set_mark(spark, folder, EMPTIED)
    return done


def stage_and_replace(df: DataFrame, path: str, partition_by: list) -> None:
    """Replace the partitions (or the table) that ``df`` has rows for, where ``df`` may read the table itself.

    The rows are written beside the table, without partitions of their own, and
    marked as complete before the old ones go; :func:`publish_leftovers`
    finishes what was stopped in between.
    """
    spark = df.sparkSession
    staging = f"{path}_staging/{uuid.uuid4().hex}"
    _write(df, staging, "errorifexists")
    set_mark(spark, staging, COMPLETE)
    overwrite_partitions(read_table(spark, staging), path, partition_by)
    remove_own_folder(spark, staging)


def merge_keyed(spark: SparkSession, rows: DataFrame, path: str, keys: list, order: list,
                partition_col: str, pick_lowest: bool = False) -> None:
    """Merge ``rows`` into a keyed table partitioned by ``partition_col``; one row per key survives.

    The winner per key is the row with the highest ``order`` (the lowest with
    ``pick_lowest``) across the table and the new rows, so the merge is
    idempotent and order-independent.  Only partitions the new rows touch are
    read and rewritten, in files whose number follows from their size: the
    merged partitions are first written to a staging folder of their own,
    marked as complete, then swapped in with a dynamic partition overwrite.
    What an earlier merge left complete but unpublished is published first, so
    a stop at any point loses nothing.  A new table has no old rows to lose and is
    written at once.  ``partition_col`` must be a function of
    the key, and one merge of a table may run at a time.
    """
    publish_leftovers(spark, path, [partition_col])
    exists = table_exists(spark, path)
    if exists:
        parts = [r[0] for r in rows.select(partition_col).distinct().collect()]
        rows = read_table(spark, path).where(F.col(partition_col).isin(parts)).unionByName(rows)
    # In key order, so that one shuffle serves both the merge and the partitions.
    rows, keys = rows.repartitionByRange(*enough_tasks(rows), partition_col, keys[0]), [partition_col, *keys]
    if pick_lowest:
        ranked = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
        window = Window.partitionBy(*keys).orderBy(*ranked)
        merged = rows.withColumn("_rank", F.row_number().over(window)).where("_rank = 1").drop("_rank")
    else:
        merged = latest_per_key(rows, keys, order)
    if exists:
        stage_and_replace(merged, path, [partition_col])
    else:
        overwrite_partitions(merged, path, [partition_col])
