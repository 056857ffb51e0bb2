"""Reports over the current order lines.

Each report is a function of the current-lines DataFrame (the bronze table in
production) and a ``run_*`` twin that reads a source folder.  Revenue is
always LineTotal rounded per line to cents and summed as an exact decimal;
order-level amounts, which repeat on every line, are counted once per order.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import date_parts, yyyymm
from ordermart.functions.money import MONEY, exact_product, exact_quotient, local_amount, local_currency, round_money
from ordermart.functions.recode import recode
from ordermart.operators.running import running_total
from ordermart.operators.versions import last_per_key
from ordermart.plans.lines import line_revenue, open_lines, order_date, read_extract_table, with_segment
from ordermart.plans.quality import daily_rate_calendar
from ordermart.rules import B2B, B2C, BASE_CURRENCY, FIRST_LINE_ORDER, STATUS_LABELS, UNKNOWN, VERSION_ORDER
from ordermart.operators.segment import is_consumer
from ordermart.sources.extract import read_source


def _sum_money(col) -> F.Column:
    return F.sum(col).cast(MONEY)


def order_headers(lines: DataFrame, columns: list) -> DataFrame:
    """One row per SalesOrderID with ``columns`` from its latest line and its line count."""
    picked = lines.groupBy("SalesOrderID").agg(
        F.max_by(F.struct(*columns), F.struct(*VERSION_ORDER)).alias("_h"),
        F.count(F.lit(1)).alias("order_lines"),
    )
    return picked.select("SalesOrderID", "order_lines", *[F.col("_h")[c].alias(c) for c in columns])


# --- flagship -----------------------------------------------------------------

def revenue_by_month_group(lines: DataFrame) -> DataFrame:
    """Consumer revenue per order month and territory group, through the territory dimension.

    A territory's group is that of its first consumer line, as the territory
    dimension keeps it.  The lines are read once: they are pre-aggregated per
    territory and month, keeping each cell's first line, and the group of each
    territory is then resolved on that small table.
    """
    consumer = lines.where(is_consumer(F.col("PersonType")))
    cells = consumer.groupBy("TerritoryID", yyyymm(F.col("OrderDate")).alias("yyyymm")).agg(
        _sum_money(line_revenue()).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.min_by(F.col("Group"), F.struct(*FIRST_LINE_ORDER)).alias("_group"),
        F.min(F.struct(*FIRST_LINE_ORDER)).alias("_first"),
    )
    territory = Window.partitionBy("TerritoryID")
    resolved = cells.withColumn("Group", F.min_by(F.col("_group"), F.col("_first")).over(territory))
    return resolved.groupBy("yyyymm", "Group").agg(
        _sum_money("revenue").alias("revenue"), F.sum("lines").alias("lines")
    )


def run_revenue_by_month_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_month_group(open_lines(spark, source_dir))


# --- order book -----------------------------------------------------------------

def status_label() -> F.Column:
    return recode(F.col("Status"), STATUS_LABELS, UNKNOWN)


def status_by_month(lines: DataFrame) -> DataFrame:
    """Lines and distinct orders per order month and status label."""
    return (
        lines.select(yyyymm(F.col("OrderDate")).alias("yyyymm"), status_label().alias("StatusDescription"),
                     "SalesOrderID")
        .groupBy("yyyymm", "StatusDescription")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("SalesOrderID").alias("orders"))
    )


def run_status_by_month(spark, source_dir):
    return status_by_month(open_lines(spark, source_dir))


def ship_lead_time_by_territory(lines: DataFrame) -> DataFrame:
    """Orders, shipped orders and order-to-ship days per territory, each order counted once."""
    orders = order_headers(lines, ["OrderDate", "ShipDate", "TerritoryID"])
    days = F.datediff(F.to_date("ShipDate"), F.to_date("OrderDate"))
    return orders.groupBy("TerritoryID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("ShipDate").alias("shipped"),
        F.avg(days).cast("double").alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
    )


def run_ship_lead_time_by_territory(spark, source_dir):
    return ship_lead_time_by_territory(open_lines(spark, source_dir))


def order_size_histogram(lines: DataFrame) -> DataFrame:
    """Orders per segment and number of lines, with the share of the segment's orders."""
    orders = order_headers(with_segment(lines), ["segment"])
    counts = orders.groupBy("segment", F.col("order_lines").cast("int").alias("size")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    # One row per segment and size: a tiny table, so a per-segment window is cheap.
    total = F.sum("orders").over(Window.partitionBy("segment"))
    return counts.withColumn("share", (F.col("orders") / total).cast("double"))


def run_order_size_histogram(spark, source_dir):
    return order_size_histogram(open_lines(spark, source_dir))


def order_amounts_by_month(lines: DataFrame) -> DataFrame:
    """Header amounts per segment and month, each order's amounts counted once."""
    amounts = ["SubTotal", "TaxAmt", "Freight", "TotalDue"]
    orders = order_headers(with_segment(lines), ["segment", "OrderDate", *amounts])
    return orders.groupBy("segment", yyyymm(F.col("OrderDate")).alias("yyyymm")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_lines").alias("lines"),
        *[_sum_money(round_money(F.col(a))).alias(a) for a in amounts],
    )


def run_order_amounts_by_month(spark, source_dir):
    return order_amounts_by_month(open_lines(spark, source_dir))


# --- revenue ----------------------------------------------------------------------

def group_growth_month_over_month(lines: DataFrame) -> DataFrame:
    """Monthly revenue per territory group beside the previous calendar month's."""
    monthly = lines.groupBy("Group", F.trunc("OrderDate", "month").alias("_month")).agg(
        _sum_money(line_revenue()).alias("revenue")
    )
    previous = monthly.select(
        F.col("Group").alias("_g"),
        F.add_months("_month", 1).alias("_next"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = monthly.join(
        previous,
        monthly.Group.eqNullSafe(previous._g) & (monthly._month == previous._next),
        "left",
    )
    growth = F.when(
        F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None)
    ).otherwise(F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1)
    return joined.select(
        "Group",
        yyyymm(F.col("_month")).alias("yyyymm"),
        "revenue",
        "prev_revenue",
        growth.cast("double").alias("growth"),
    )


def run_group_growth_month_over_month(spark, source_dir):
    return group_growth_month_over_month(open_lines(spark, source_dir))


def revenue_by_product_year(lines: DataFrame) -> DataFrame:
    """Units, revenue and orders per segment, product and order year."""
    return (
        with_segment(lines)
        .groupBy("segment", "ProductID", F.year("OrderDate").alias("Year"))
        .agg(
            F.sum("OrderQty").cast("long").alias("units"),
            _sum_money(line_revenue()).alias("revenue"),
            F.countDistinct("SalesOrderID").alias("orders"),
        )
    )


def run_revenue_by_product_year(spark, source_dir):
    return revenue_by_product_year(open_lines(spark, source_dir))


def top_customers_by_revenue(lines: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` customers by revenue in each segment, ties to the lower CustomerID.

    The rank filter is planned with a partial top-k before the shuffle, so
    only ``top`` rows per segment and task are exchanged.
    """
    per_customer = with_segment(lines).groupBy("segment", "CustomerID").agg(
        _sum_money(line_revenue()).alias("revenue"), F.countDistinct("SalesOrderID").alias("orders")
    )
    window = Window.partitionBy("segment").orderBy(F.col("revenue").desc(), F.col("CustomerID").asc())
    ranked = per_customer.withColumn("rank", F.row_number().over(window))
    return ranked.where(F.col("rank") <= top).select("segment", "rank", "CustomerID", "revenue", "orders")


def run_top_customers_by_revenue(spark, source_dir):
    return top_customers_by_revenue(open_lines(spark, source_dir))


def top_products_per_territory(lines: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` products by revenue per territory, ties to the lower ProductID."""
    per_product = lines.groupBy("TerritoryID", "ProductID").agg(
        _sum_money(line_revenue()).alias("revenue"), F.sum("OrderQty").cast("long").alias("units")
    )
    window = Window.partitionBy("TerritoryID").orderBy(F.col("revenue").desc(), F.col("ProductID").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(window))
    return ranked.where(F.col("rank") <= top).select("TerritoryID", "rank", "ProductID", "revenue", "units")


def run_top_products_per_territory(spark, source_dir):
    return top_products_per_territory(open_lines(spark, source_dir))


def local_revenue_by_currency_month(lines: DataFrame) -> DataFrame:
    """Line revenue in local currency per currency and month, with unconvertible lines counted."""
    currency = local_currency(F.col("ToCurrencyCode"))
    local = round_money(local_amount(F.col("LineTotal"), currency, F.col("AverageRate")))
    rows = lines.select(currency.alias("LocalCurrency"), yyyymm(F.col("OrderDate")).alias("yyyymm"),
                        local.alias("_local"))
    return rows.groupBy("LocalCurrency", "yyyymm").agg(
        F.coalesce(_sum_money("_local"), F.lit(0).cast(MONEY)).alias("local_revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_local").isNull()).alias("unconverted"),
    )


def run_local_revenue_by_currency_month(spark, source_dir):
    return local_revenue_by_currency_month(open_lines(spark, source_dir))


def segment_share_by_year(lines: DataFrame) -> DataFrame:
    """Consumer and business revenue per order year and the consumer share."""
    rev = line_revenue()
    seg = with_segment(lines)
    yearly = seg.groupBy(F.year("OrderDate").alias("Year")).agg(
        F.coalesce(_sum_money(F.when(F.col("segment") == B2C, rev)), F.lit(0).cast(MONEY)).alias("b2c_revenue"),
        F.coalesce(_sum_money(F.when(F.col("segment") == B2B, rev)), F.lit(0).cast(MONEY)).alias("b2b_revenue"),
    )
    total = F.col("b2c_revenue") + F.col("b2b_revenue")
    share = F.when(total == 0, F.lit(None)).otherwise(
        F.col("b2c_revenue").cast("double") / total.cast("double")
    )
    return yearly.withColumn("b2c_share", share.cast("double"))


def run_segment_share_by_year(spark, source_dir):
    return segment_share_by_year(open_lines(spark, source_dir))


def discount_cost_by_product(lines: DataFrame) -> DataFrame:
    """Gross value and value given away through discounts per segment and product, exact until the final rounding."""
    gross = F.col("UnitPrice").cast("decimal(17,4)") * F.col("OrderQty").cast("decimal(10,0)")
    given = gross * F.col("UnitPriceDiscount").cast("decimal(9,4)")
    return (
        with_segment(lines)
        .groupBy("segment", "ProductID")
        .agg(
            round_money(F.sum(gross)).alias("gross"),
            round_money(F.sum(given)).alias("discount"),
            F.count_if(F.col("UnitPriceDiscount") > 0).alias("discounted_lines"),
        )
    )


def run_discount_cost_by_product(spark, source_dir):
    return discount_cost_by_product(open_lines(spark, source_dir))


# --- customers --------------------------------------------------------------------

def customer_order_summary(lines: DataFrame) -> DataFrame:
    """Per customer: orders, lines, revenue, order totals once per order, first and last order date."""
    version = F.struct(*VERSION_ORDER)
    orders = lines.groupBy("CustomerID", "SalesOrderID").agg(
        F.count(F.lit(1)).alias("_lines"),
        _sum_money(line_revenue()).alias("_revenue"),
        F.min(order_date()).alias("_first"),
        F.max(order_date()).alias("_last"),
        F.max_by("TotalDue", version).alias("_due"),
        F.max(version).alias("_version"),
    )
    # An order's amounts are those of its latest line, whichever customer that line names.
    header = F.max_by("_due", "_version").over(Window.partitionBy("SalesOrderID"))
    return orders.withColumn("_due", header).groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        _sum_money(F.col("_revenue")).alias("revenue"),
        _sum_money(round_money(F.col("_due"))).alias("total_due"),
        F.min("_first").alias("first_order"),
        F.max("_last").alias("last_order"),
    )


def run_customer_order_summary(spark, source_dir):
    return customer_order_summary(open_lines(spark, source_dir))


def customer_running_revenue(lines: DataFrame) -> DataFrame:
    """Each customer's orders in time order with the cumulative revenue to date.

    The running sum is computed per customer and day block (see
    :func:`ordermart.operators.running.running_total`), so a customer with a
    large share of all orders is spread over many tasks.
    """
    revenue = lines.groupBy("SalesOrderID").agg(_sum_money(line_revenue()).alias("order_revenue"))
    headers = order_headers(lines, ["CustomerID", "OrderDate"])
    orders = headers.join(revenue, "SalesOrderID").withColumn("_day", F.to_date("OrderDate"))
    ranked = running_total(
        orders,
        keys=["CustomerID"],
        block="_day",
        order=["OrderDate", "SalesOrderID"],
        value="order_revenue",
        total_name="running_revenue",
        position_name="order_no",
    )
    return ranked.select(
        "SalesOrderID", "CustomerID", F.col("_day").alias("OrderDate"), "order_revenue", "order_no",
        "running_revenue",
    )


def run_customer_running_revenue(spark, source_dir):
    return customer_running_revenue(open_lines(spark, source_dir))


def monthly_active_customers(lines: DataFrame) -> DataFrame:
    """Distinct ordering customers and first-time customers per segment and month."""
    seg = with_segment(lines).select("segment", "CustomerID", F.trunc("OrderDate", "month").alias("_m"))
    active = seg.groupBy("segment", "_m").agg(F.countDistinct("CustomerID").alias("active"))
    first = seg.groupBy("segment", "CustomerID").agg(F.min("_m").alias("_m"))
    new = first.groupBy("segment", "_m").agg(F.count(F.lit(1)).alias("new"))
    joined = active.join(new, ["segment", "_m"], "left")
    return joined.select(
        "segment", yyyymm(F.col("_m")).alias("yyyymm"), "active",
        F.coalesce(F.col("new"), F.lit(0)).cast("long").alias("new"),
    )


def run_monthly_active_customers(spark, source_dir):
    return monthly_active_customers(open_lines(spark, source_dir))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers by month of first order and how many order again k months later."""
    months = lines.select("CustomerID", F.trunc("OrderDate", "month").alias("_m")).distinct()
    first = months.groupBy("CustomerID").agg(F.min("_m").alias("_cohort"))
    offsets = months.join(first, "CustomerID").select(
        "CustomerID", "_cohort",
        F.months_between("_m", "_cohort").cast("int").alias("k"),
    )
    active = offsets.groupBy("_cohort", "k").agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "_cohort").select(
        yyyymm(F.col("_cohort")).alias("cohort"), "k", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def run_cohort_retention(spark, source_dir):
    return cohort_retention(open_lines(spark, source_dir))


def sorted_order_dates(lines: DataFrame) -> DataFrame:
    """The distinct consumer order dates in ascending order, with calendar parts."""
    dates = lines.where(is_consumer(F.col("PersonType"))).select(order_date().alias("OrderDate")).distinct()
    return dates.withColumns(date_parts(F.col("OrderDate"))).orderBy("OrderDate")


def run_sorted_order_dates(spark, source_dir):
    return sorted_order_dates(open_lines(spark, source_dir))


# --- exchange gains --------------------------------------------------------------


def exchange_gain_by_ship_month(extract: DataFrame, rates: DataFrame) -> DataFrame:
    """Gain or loss from rates that moved between order and shipment, per currency and month of shipment.

    An order is owed in local currency at the rate it was placed at; it is worth
    that amount at the rate last published on or before the day it was shipped.
    Orders that lack either rate are counted as ``unrated`` and add no amount.
    """
    header = last_per_key(extract, ["SalesOrderID"], VERSION_ORDER, ["ShipDate", "ToCurrencyCode", "TotalDue", "AverageRate"])
    orders = header.where(F.col("ShipDate").isNotNull() & (F.col("ToCurrencyCode") != F.lit(BASE_CURRENCY))).select(
        "ToCurrencyCode", F.to_date("ShipDate").alias("day"), round_money(F.col("TotalDue")).alias("usd_ordered"),
        round_money(exact_product(F.col("TotalDue"), F.col("AverageRate"))).alias("local_due"))
    published = rates.where((F.col("FromCurrencyCode") == F.lit(BASE_CURRENCY)) & (F.col("AverageRate") > 0))
    daily = last_per_key(published.withColumn("CurrencyRateDate", F.to_date("CurrencyRateDate")),
                         ["ToCurrencyCode", "CurrencyRateDate"], ["CurrencyRateID"], ["AverageRate"])
    until = extract.agg(F.max(F.to_date("ShipDate"))).first()[0]
    calendar = daily_rate_calendar(daily, until).select("ToCurrencyCode", "day", F.col("AverageRate").alias("_rate"))
    rated = F.col("local_due").isNotNull() & F.col("_rate").isNotNull()
    valued = orders.join(calendar, ["ToCurrencyCode", "day"], "left").withColumn(
        "usd_shipped", exact_quotient(F.col("local_due"), F.col("_rate")))
    amounts = ["local_due", "usd_ordered", "usd_shipped"]
    totals = valued.groupBy("ToCurrencyCode", F.date_format("day", "yyyyMM").alias("yyyymm")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(~rated).alias("unrated"),
        *[F.coalesce(_sum_money(F.when(rated, F.col(c))), F.lit(0).cast(MONEY)).alias(c) for c in amounts])
    return totals.withColumn("gain", (F.col("usd_shipped") - F.col("usd_ordered")).cast(MONEY))


def run_exchange_gain_by_ship_month(spark, source_dir):
    return exchange_gain_by_ship_month(read_extract_table(spark, source_dir), read_source(spark, source_dir, "currency_rates"))
