"""Stored tables under database and table names, and summaries of the star schemas read by those names."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import MONEY
from ordermart.plans.bronze import BLOCK
from ordermart.plans.gold import FACT_REFERENCES, MARTS
from ordermart.plans.refresh import build_marts, refresh
from ordermart.rules import B2B, B2C, LINE_KEY
from ordermart.session import new_run_dir
from ordermart.sources.extract import table_path
from ordermart.sources.tables import location, read_table


def publish(spark: SparkSession, tables: dict, database: str) -> dict:
    """Make names in a database of the session's catalog show stored tables ({table name: path}); returns the full names.

    The tables stay where they are.  Call it after every job that wrote them:
    partitions that are new or gone are registered, and an entry whose columns
    the job changed is made anew.  A name that is taken by a table at another
    path is an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = {}
    for name, path in tables.items():
        full = names[name] = f"`{database}`.`{name.replace('.', '_').lower()}`"
        if spark.catalog.tableExists(full):
            found = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").where("col_name = 'Location'").first()["data_type"]
            if location(spark, found) != location(spark, path):
                raise ValueError(f"{full} is taken by the table at {found}")
            if spark.table(full).schema != read_table(spark, path).schema:
                spark.sql(f"DROP TABLE {full}")  # of a table with a location, only the name goes
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} USING parquet LOCATION '{path}'")
        if any(column.isPartition for column in spark.catalog.listColumns(full)):
            spark.sql(f"MSCK REPAIR TABLE {full} SYNC PARTITIONS")
        spark.catalog.refreshTable(full)
    return names


def publish_marts(spark: SparkSession, marts: dict, database: str) -> dict:
    """Register every table of the marts ({segment: {table name: path}}), as ``b2c_dim_date`` and so on."""
    return publish(spark, {f"{seg}.{name}": path for seg, paths in marts.items() for name, path in paths.items()}, database)


def column_profile(spark: SparkSession, names: dict) -> DataFrame:
    """Rows, NULLs and distinct values of every column of published tables ({label: full name}), one pass per table."""
    parts = []
    for label, name in names.items():
        table = spark.table(name).drop(BLOCK)  # where rows are stored, not what they say
        counts = table.agg(*[
            F.struct(F.lit(label).alias("table_name"), F.lit(column).alias("column_name"), F.lit(place).alias("position"),
                     F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(column).isNull()).alias("null_count"),
                     F.count_distinct(F.col(column)).alias("distinct_count")).alias(f"c{place}")
            for place, column in enumerate(table.columns, 1)
        ])
        parts.append(counts.select(F.inline(F.array(*counts.columns))))
    return reduce(DataFrame.unionByName, parts)


def run_mart_column_profile(spark, source_dir):
    """Refresh everything, publish bronze, silver and gold by name, and profile the columns of both marts."""
    root = new_run_dir(spark, "mart_column_profile")
    tables = refresh(spark, table_path(source_dir, "order_extract"), root)
    names = publish(spark, tables, f"sales_{root.rsplit('-', 1)[-1]}")
    return column_profile(spark, {label: name for label, name in names.items() if "." in label})


# Attributes to group by: the dimension that has each, and how it follows from its columns.
SALES_BY = {
    "Year": ("Dim_Date", lambda: F.col("Year")),
    "Group": ("Dim_Territory", lambda: F.col("Group")),
    "ProductType": ("Dim_Product", lambda: F.substring_index("ProductNumber", "-", 1)),
}


def _with_dimension(spark: SparkSession, facts: DataFrame, table: str, dimension: str, columns: dict) -> DataFrame:
    """Facts with columns of a dimension; NULL keys match NULL."""
    fact_keys, keys = FACT_REFERENCES[dimension]
    members = spark.table(table).select(*[F.col(k).alias(f"_{k}") for k in keys], *[c.alias(n) for n, c in columns.items()])
    matches = reduce(Column.__and__, [facts[f].eqNullSafe(members[f"_{k}"]) for f, k in zip(fact_keys, keys, strict=True)])
    return facts.join(members, matches, "left").drop(*[f"_{k}" for k in keys])


def sales_summary(spark: SparkSession, database: str, by: dict = SALES_BY) -> DataFrame:
    """Lines, units, revenue, orders and order totals of the published marts by dimension attributes.

    Each measure has its own grain: units and revenue are summed over lines,
    and an order's total counts once in every combination the order occurs in,
    taken from its fact there with the highest line id.
    """
    cents = lambda name: F.round(F.col(name), 2).cast(MONEY)  # stored as doubles, exact to the cent
    parts = []
    for segment, specs in MARTS.items():
        table = lambda name, seg=segment: f"`{database}`.`{seg}_{name}`".lower()
        facts = spark.table(table(specs[-1].name))
        joined = _with_dimension(spark, facts, table("Dim_SalesOrderDetail"), "Dim_SalesOrderDetail",
                                 {"_units": F.col("OrderQty"), "_revenue": cents("LineTotal")})
        for dimension in dict.fromkeys(d for d, _ in by.values()):
            own = {f"_by_{name}": make() for name, (d, make) in by.items() if d == dimension}
            joined = _with_dimension(spark, joined, table(dimension), dimension, own)
        parts.append(joined.select(
            F.lit(segment).alias("segment"), *[F.col(f"_by_{name}").alias(name) for name in by], *[f"{k}" for k in LINE_KEY],
            "_units", "_revenue", cents("TotalDue").alias("_due")))
    keys = ["segment", *by]
    orders = reduce(DataFrame.unionByName, parts).groupBy(*keys, LINE_KEY[0]).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("_units").alias("_units"), F.sum("_revenue").alias("_revenue"),
        F.max_by("_due", LINE_KEY[1]).alias("_due"),
    )
    return orders.groupBy(*keys).agg(
        F.sum("_lines").alias("lines"), F.sum("_units").cast("long").alias("units"),
        F.sum("_revenue").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders"),
        F.sum("_due").cast(MONEY).alias("total_due"),
    )


def run_mart_sales_summary(spark, source_dir):
    """Load both marts from the extract, publish them under names of their own, and summarise them."""
    root = new_run_dir(spark, "mart_sales_summary")
    database = f"sales_{root.rsplit('-', 1)[-1]}"
    publish_marts(spark, build_marts(spark, source_dir, root, (B2C, B2B)), database)
    return sales_summary(spark, database)
