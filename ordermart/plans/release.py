"""Consumer sales that can be shared without exposing anyone.

Every released row covers at least a given number of customers who are alike in
some attributes.  Customers whose full description is shared by too few are
described by one attribute less, and so on; whoever is still alone in the end
is withheld.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.money import MONEY
from ordermart.operators.segment import is_consumer
from ordermart.operators.versions import first_per_key
from ordermart.plans.lines import line_revenue, open_lines
from ordermart.plans.silver import SURVEY, with_document_fields
from ordermart.rules import FIRST_LINE_ORDER, SURVEY_COLUMNS
from ordermart.session import new_run_dir, shared_dir
from ordermart.sources.tables import overwrite, read_table

ATTRIBUTES = ("Group", "Gender", "MaritalStatus", "Education", "Occupation")
SMALLEST_GROUP = 10


def consumer_attributes(consumers: DataFrame, attributes) -> DataFrame:
    """Each customer's attributes, from its first line: columns of the line or fields of its survey document."""
    own = [a for a in attributes if a not in SURVEY_COLUMNS]
    first = first_per_key(consumers, ["CustomerID"], FIRST_LINE_ORDER, [SURVEY, *own])
    return with_document_fields(first, contact=False, survey=True, group="CustomerID").select("CustomerID", *attributes)


def detail_levels(customers: DataFrame, attributes, smallest: int) -> DataFrame:
    """For every combination of attributes, by how many of them (``kept``) its customers can be described.

    Works on one row per combination with its number of customers.  What is
    left after the last attribute gets level 0, however few customers it has.
    """
    cells = customers.groupBy(*attributes).agg(F.count(F.lit(1)).alias("_n")).withColumn("kept", F.lit(None).cast("int"))
    for level in range(len(attributes), 0, -1):
        left = F.sum(F.when(F.col("kept").isNull(), F.col("_n"))).over(Window.partitionBy(*attributes[:level]))
        cells = cells.withColumn("kept", F.coalesce("kept", F.when(left >= smallest, F.lit(level))))
    return cells.drop("_n").fillna(0, ["kept"])


def anonymous_consumer_release(lines: DataFrame, attributes=ATTRIBUTES, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Customers, orders and revenue per released group of consumers; no customer counts twice.

    ``attributes`` go from the one to keep longest to the one to give up first.
    """
    attributes = list(attributes)
    shared_dir(lines.sparkSession)
    consumers = lines.where(is_consumer(F.col("PersonType")))
    customers = consumer_attributes(consumers, attributes).checkpoint()
    levels = detail_levels(customers, attributes, smallest).select("kept", *[F.col(a).alias(f"_{a}") for a in attributes])
    alike = reduce(Column.__and__, [F.col(a).eqNullSafe(F.col(f"_{a}")) for a in attributes])
    described = customers.join(levels, alike).select(
        "CustomerID", "kept", *[F.when(F.col("kept") > i, F.col(a)).alias(a) for i, a in enumerate(attributes)])
    orders = consumers.groupBy("CustomerID", "SalesOrderID").agg(F.sum(line_revenue()).alias("revenue"))
    groups = orders.join(described, "CustomerID").groupBy("kept", *attributes).agg(
        F.countDistinct("CustomerID").alias("customers"), F.countDistinct("SalesOrderID").alias("orders"),
        F.sum("revenue").cast(MONEY).alias("revenue"))
    return groups.where(F.col("customers") >= smallest)


def write_release(lines: DataFrame, path: str, attributes=ATTRIBUTES, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Write the released table, replacing an earlier release of the same attributes; returns its rows."""
    overwrite(anonymous_consumer_release(lines, attributes, smallest), path)
    return read_table(lines.sparkSession, path)


def run_anonymous_consumer_release(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_release(open_lines(spark, source_dir), new_run_dir(spark, "anonymous_consumer_release") + "/released")
