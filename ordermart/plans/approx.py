"""Approximate reports: bounded error, cheap at any scale."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import yyyymm
from ordermart.functions.money import round_money
from ordermart.operators.sketches import heavy_hitters
from ordermart.plans.lines import open_lines, with_segment
from ordermart.plans.reports import order_headers


def approx_distinct_customers_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct ordering customers per segment and month from HyperLogLog++ sketches (relative error ``rsd``)."""
    return with_segment(lines).groupBy("segment", yyyymm(F.col("OrderDate")).alias("yyyymm")).agg(
        F.approx_count_distinct("CustomerID", rsd).cast("long").alias("customers")
    )


def run_approx_distinct_customers_by_month(spark, source_dir):
    return approx_distinct_customers_by_month(open_lines(spark, source_dir))


def approx_order_value_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per territory group (rank error <= n/accuracy)."""
    orders = order_headers(lines, ["TotalDue", "Group"]).withColumn(
        "_value", round_money(F.col("TotalDue")).cast("double")
    )
    return orders.groupBy("Group").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("_value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select("Group", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def run_approx_order_value_quantiles(spark, source_dir):
    return approx_order_value_quantiles(open_lines(spark, source_dir))


def approx_top_products_by_units(lines: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Products selling at least ``share`` of all units, with unit estimates within ``error`` of the total.

    A Misra-Gries summary with 1/error counters undercounts by at most
    error * T, so keeping estimates >= (share - error) * T returns every heavy
    product and none below share - error.
    """
    total = lines.agg(F.sum("OrderQty")).first()[0] or 0
    counters = int(math.ceil(1 / error))
    estimates = heavy_hitters(lines, "ProductID", "OrderQty", counters)
    return estimates.where(F.col("estimate") >= F.lit((share - error) * total)).select(
        "ProductID", F.col("estimate").alias("units")
    )


def run_approx_top_products_by_units(spark, source_dir):
    return approx_top_products_by_units(open_lines(spark, source_dir))
