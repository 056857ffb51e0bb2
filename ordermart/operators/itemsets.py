"""Co-occurrence counts of items in baskets.

Baskets are sets of distinct items, one row per basket.  Sets are built from
a basket's own sorted items by ``explode`` and counted by an aggregate that
combines inside each task, so the shuffle carries every distinct set once per
task.  A larger set is only built from smaller ones that are frequent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(rows: DataFrame, basket: str, item: str) -> DataFrame:
    """One row per basket with its sorted distinct items (``items``)."""
    return rows.where(F.col(item).isNotNull()).groupBy(basket).agg(
        F.array_sort(F.collect_set(item)).alias("items")
    )


def _next_item(found: DataFrame, name: str) -> DataFrame:
    """One row for each item in ``rest``, which then holds only the items after it."""
    return found.select("*", F.posexplode("rest").alias("_place", name)).withColumn(
        "rest", F.slice("rest", F.col("_place") + 2, F.size("rest"))
    ).drop("_place")


def _counted(found: DataFrame, columns: list) -> DataFrame:
    return found.groupBy(*columns).agg(F.count(F.lit(1)).alias("orders"))


def pair_counts(basket_rows: DataFrame) -> DataFrame:
    """(item_0, item_1, orders): the baskets that hold each pair, items ascending."""
    first = _next_item(basket_rows.select(F.col("items").alias("rest")), "item_0")
    return _counted(_next_item(first, "item_1"), ["item_0", "item_1"])


def triple_counts(basket_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """(item_0, item_1, item_2, orders) of all triples whose three pairs are among ``pairs``."""

    def frequent(found: DataFrame, a: str, b: str) -> DataFrame:
        return found.join(pairs.select(F.col("item_0").alias(a), F.col("item_1").alias(b)), [a, b], "left_semi")

    first = _next_item(basket_rows.select(F.col("items").alias("rest")), "item_0")
    two = frequent(_next_item(first, "item_1"), "item_0", "item_1")
    three = frequent(frequent(_next_item(two, "item_2"), "item_0", "item_2"), "item_1", "item_2")
    return _counted(three, ["item_0", "item_1", "item_2"])
