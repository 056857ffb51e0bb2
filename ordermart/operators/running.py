"""Running totals that stay parallel when one partition key is very large.

A plain window partitioned by customer sends all of a customer's rows to one
task.  Here rows are cut into ordered blocks (for example one per day): each
block is summed, block offsets are a running sum over the small table of
block totals, and each row adds its block's offset to its running sum within
the block.  No task ever holds more than one block of one key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: list, block: str, order: list, value: str,
                  total_name: str, position_name: str) -> DataFrame:
    """Add the running sum of ``value`` and the 1-based position within ``keys``.

    ``block`` must be a column that never decreases along ``order`` (a date of
    an ordering timestamp, say), and ``order`` must be unique within ``keys``.
    """
    totals = df.groupBy(*keys, block).agg(
        F.sum(value).alias("_block_sum"), F.count(F.lit(1)).alias("_block_rows")
    )
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        block,
        F.coalesce(F.sum("_block_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_block_rows").over(before), F.lit(0)).alias("_rows_before"),
    )
    within = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranked = df.withColumns(
        {
            "_sum_within": F.sum(value).over(within),
            "_pos_within": F.row_number().over(Window.partitionBy(*keys, block).orderBy(*order)),
        }
    )
    joined = ranked.join(offsets, [*keys, block])
    return joined.withColumns(
        {
            total_name: (F.col("_sum_before") + F.col("_sum_within")).cast(df.schema[value].dataType),
            position_name: (F.col("_rows_before") + F.col("_pos_within")).cast("int"),
        }
    ).drop("_sum_before", "_rows_before", "_sum_within", "_pos_within")
