"""Pick one row per key with a fixed order, so results never depend on file order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Whole lines with their documents take a few kilobytes each; so many are sorted in a task's memory.
ROWS_PER_TASK = 100_000


def _desc(cols):
    return [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in cols]


def enough_tasks(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> list:
    """The first argument of a repartition whose tasks hold about ``rows_per_task`` rows.

    Empty where the session's number of shuffle partitions is enough: adaptive
    execution may then join small ones.
    """
    tasks = -(-df.count() // rows_per_task)
    return [tasks] if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def side_by_side(df: DataFrame, key: str) -> DataFrame:
    """The rows of each ``key`` in one task and one after the other, in tasks that do not grow with the table.

    Rows of one order repeat its customer, documents and amounts, and shuffle
    files compress such neighbours well.  What is then grouped by ``key`` and
    further columns needs no shuffle of its own.
    """
    return df.repartition(*enough_tasks(df), key)


def latest_per_key(df: DataFrame, keys: list, order: list) -> DataFrame:
    """Keep the whole row with the highest ``order`` per key.

    Planned as ``row_number() = 1``: Spark trims each partition to one row per
    key before the shuffle (WindowGroupLimit), so copies and old versions do not
    travel.  Ties on ``order`` must be identical rows.
    """
    window = Window.partitionBy(*keys).orderBy(*_desc(order))
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def first_per_key(df: DataFrame, keys: list, order: list, columns: list) -> DataFrame:
    """One row per key with ``columns`` taken from its lowest-``order`` row.

    An aggregate (``min_by`` over a struct) rather than a window: it combines
    partially before the shuffle, so a key holding a large share of the rows
    costs one small partial row per task.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    values = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min_by(values, ordering).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[c].alias(c) for c in columns])


def last_per_key(df: DataFrame, keys: list, order: list, columns: list) -> DataFrame:
    """One row per key with ``columns`` taken from its highest-``order`` row (see :func:`first_per_key`)."""
    ordering = F.struct(*[F.col(c) for c in order])
    values = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.max_by(values, ordering).alias("_last"))
    return picked.select(*keys, *[F.col("_last")[c].alias(c) for c in columns])
