"""Global ranks and equal-size score groups without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Here the
rows are range-partitioned on the sort key, ranked inside each range, and
shifted by the row count of all earlier ranges (a table with one row per
range).  Every task holds one range.  The ranges are stored before they are
counted: their bounds are sampled, so computing them twice would rank rows in
one set of ranges and shift them by the sizes of another.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import shared_dir


def global_rank(df: DataFrame, order: list, name: str = "rank", partitions: int = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (break ties with a key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    sizes = local.groupBy("_range").agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_range", "_local", "_offset")
    )


def equal_groups(rank: Column, total: Column, groups: int) -> Column:
    """Group number 1..groups of a 1-based rank among ``total`` rows.

    Groups are consecutive, their sizes differ by at most one and the earlier
    groups are the larger ones (the NTILE rule).
    """
    size = F.floor(total / groups)
    extra = total % groups
    big = extra * (size + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (size + 1)) + 1).otherwise(
        extra + F.floor((rank - big - 1) / size) + 1
    ).cast("int")
