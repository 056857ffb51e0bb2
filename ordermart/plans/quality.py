"""Data-quality checks on the landed extract and the current lines.

Each check is a DataFrame of findings: an empty result means the data passed.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import local_currency, round_money
from ordermart.operators.merge import insert_missing
from ordermart.operators.versions import last_per_key, side_by_side
from ordermart.plans.lines import open_lines, read_extract_table
from ordermart.rules import BASE_CURRENCY, LINE_KEY, PERSON_TYPE_CODES, STATUS_LABELS, VERSION_ORDER
from ordermart.session import new_run_dir
from ordermart.sources.extract import EXTRACT_SCHEMA, check_landed_schema, landed_files, read_source
from ordermart.sources.tables import append, read_table, table_exists


def _sorted_reasons(checks: dict) -> F.Column:
    """Names of the failed checks, sorted ascending (empty when none failed)."""
    names = [F.when(cond, F.lit(name)) for name, cond in sorted(checks.items())]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def _present(df: DataFrame) -> DataFrame:
    """Rows whose findings list is not empty."""
    return df.where(F.size("_found") > 0)


# --- landing ------------------------------------------------------------------------

QUARANTINE_RULES = {
    "status": lambda: F.col("Status").isNull() | ~F.col("Status").isin(list(STATUS_LABELS)),
    "person_type": lambda: F.col("PersonType").isNull() | ~F.col("PersonType").isin(list(PERSON_TYPE_CODES)),
    "territory": lambda: F.col("TerritoryID").isNull(),
    "rate": lambda: F.col("ToCurrencyCode").isNotNull() & (F.col("ToCurrencyCode") != F.lit(BASE_CURRENCY))
    & F.col("AverageRate").isNull(),
    "totals": lambda: F.col("TotalDue") != (F.col("SubTotal") + F.col("TaxAmt") + F.col("Freight")),
}


def with_quarantine_reasons(extract: DataFrame) -> DataFrame:
    """Every row, unchanged, plus ``reasons``: the rules it fails, sorted (empty when it passes)."""
    return extract.withColumn("reasons", _sorted_reasons({k: F.coalesce(v(), F.lit(False))
                                                          for k, v in QUARANTINE_RULES.items()}))


def quarantine(spark: SparkSession, landing_path: str, quarantine_path: str) -> DataFrame:
    """Append the failing landed rows with their reasons to the quarantine table.

    The landed rows themselves pass on unchanged (bronze still takes them).
    Copies (rows sharing extract_seq) are quarantined once, and rows that an
    earlier check of the same landing found are not added again.
    """
    check_landed_schema(spark, landed_files(spark, landing_path))
    extract = spark.read.schema(EXTRACT_SCHEMA).parquet(landing_path)
    checked = with_quarantine_reasons(extract).where(F.size("reasons") > 0)
    failing = checked.dropDuplicates(["extract_seq"])
    if table_exists(spark, quarantine_path):
        failing = insert_missing(read_table(spark, quarantine_path), failing, ["extract_seq"])
    append(failing.select("extract_seq", "batch_id", *LINE_KEY, "reasons"), quarantine_path)
    return read_table(spark, quarantine_path)


def run_extract_quarantine(spark, source_dir):
    from ordermart.sources.extract import table_path

    path = new_run_dir(spark, "extract_quarantine") + "/quarantine"
    return quarantine(spark, table_path(source_dir, "order_extract"), path)


def landing_run_audit(extract: DataFrame) -> DataFrame:
    """Per landed run: rows, exact copies, line keys, new and changed keys, orders and extraction time."""
    per_run = extract.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("extract_seq").alias("_seqs"),
        F.countDistinct("SalesOrderID").alias("orders"),
        F.min("ExtractedAt").alias("extracted_at"),
    )
    keys = extract.select(*LINE_KEY, "batch_id").distinct()
    first_run = keys.groupBy(*LINE_KEY).agg(F.min("batch_id").alias("_first"))
    classified = keys.join(first_run, LINE_KEY).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("line_keys"),
        F.count_if(F.col("_first") == F.col("batch_id")).alias("new_keys"),
        F.count_if(F.col("_first") < F.col("batch_id")).alias("changed_keys"),
    )
    return per_run.join(classified, "batch_id").select(
        "batch_id", "rows", (F.col("rows") - F.col("_seqs")).alias("copies"), "line_keys", "new_keys",
        "changed_keys", "orders", "extracted_at",
    )


def run_landing_run_audit(spark, source_dir):
    return landing_run_audit(read_extract_table(spark, source_dir))


# --- versions ------------------------------------------------------------------------

UNCOMPARED = {"batch_id", "ExtractedAt", "extract_seq"}


def line_version_changes(extract: DataFrame) -> DataFrame:
    """For each re-sent version of a line, the columns that changed since the version before.

    A version is a line's row with the highest extract_seq in one run.  The
    previous version is found by a window over each line's few versions.
    """
    compared = [c for c in extract.columns if c not in UNCOMPARED]
    versions = side_by_side(extract, LINE_KEY[0]).groupBy(*LINE_KEY, "batch_id").agg(
        F.max_by(F.struct(*compared), F.col("extract_seq")).alias("_v")
    )
    from pyspark.sql import Window

    window = Window.partitionBy(*LINE_KEY).orderBy("batch_id")
    paired = versions.withColumns(
        {"prev_batch_id": F.lag("batch_id").over(window), "_p": F.lag("_v").over(window)}
    ).where(F.col("prev_batch_id").isNotNull())
    changed = _sorted_reasons({c: ~F.col("_v")[c].eqNullSafe(F.col("_p")[c]) for c in compared})
    return paired.select(*LINE_KEY, "batch_id", "prev_batch_id", changed.alias("changed_columns"))


def run_line_version_changes(spark, source_dir):
    return line_version_changes(read_extract_table(spark, source_dir))


def order_revision_history(extract: DataFrame) -> DataFrame:
    """Per order: runs that sent it, first and last run, revisions, latest status and lines."""
    return extract.groupBy("SalesOrderID").agg(
        F.countDistinct("batch_id").alias("versions"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.min("RevisionNumber").alias("min_revision"),
        F.max("RevisionNumber").alias("max_revision"),
        F.max_by(F.struct(F.col("Status")), F.struct(*VERSION_ORDER))["Status"].alias("last_status"),
        F.countDistinct("SalesOrderDetailID").alias("lines"),
    )


def run_order_revision_history(spark, source_dir):
    return order_revision_history(read_extract_table(spark, source_dir))


def first_deliveries(extract: DataFrame) -> DataFrame:
    """Each line's first delivery: lowest batch_id, then highest extract_seq."""
    return extract.groupBy(*LINE_KEY).agg(
        F.min_by(F.struct("OrderDate", "ExtractedAt"), F.struct(F.col("batch_id"), -F.col("extract_seq")))
        .alias("_f")
    ).select(*LINE_KEY, F.to_date("_f.OrderDate").alias("order_date"),
             F.to_date("_f.ExtractedAt").alias("first_extracted"))


def late_arriving_lines(extract: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Lines first delivered more than ``max_lag_days`` after their order date."""
    first = first_deliveries(extract).withColumn("lag_days", F.datediff("first_extracted", "order_date"))
    return first.where(F.col("lag_days") > max_lag_days)


def run_late_arriving_lines(spark, source_dir):
    return late_arriving_lines(read_extract_table(spark, source_dir))


def order_amount_reconciliation(extract: DataFrame) -> DataFrame:
    """Order versions whose header amounts disagree with each other or with their lines."""
    rows = extract.dropDuplicates(["extract_seq"])
    amounts = ["SubTotal", "TaxAmt", "Freight", "TotalDue"]
    per_version = rows.groupBy("SalesOrderID", "batch_id").agg(
        F.sum("LineTotal").cast("decimal(38,6)").alias("line_sum"),
        *[F.countDistinct(F.coalesce(F.col(a).cast("string"), F.lit("null"))).alias(f"_n_{a}") for a in amounts],
        F.collect_set(F.col("SubTotal")).alias("_subtotals"),
        F.count_if(F.col("TotalDue") != F.col("SubTotal") + F.col("TaxAmt") + F.col("Freight")).alias("_bad_total"),
    )
    inconsistent = reduce(lambda a, b: a | b, [F.col(f"_n_{a}") > 1 for a in amounts])
    expected_sub = round_money(F.col("line_sum"), 4)
    subtotal = F.exists(F.col("_subtotals"), lambda s: s != expected_sub)
    issues = _sorted_reasons({"inconsistent": inconsistent, "subtotal": subtotal, "total": F.col("_bad_total") > 0})
    return per_version.select("SalesOrderID", "batch_id", "line_sum", issues.alias("issues")).where(
        F.size("issues") > 0
    )


def run_order_amount_reconciliation(spark, source_dir):
    return order_amount_reconciliation(read_extract_table(spark, source_dir))


# --- reference tables ------------------------------------------------------------------

RATE_COLUMNS = ["CurrencyRateDate", "FromCurrencyCode", "ToCurrencyCode", "AverageRate", "EndOfDayRate"]


def rate_check_against_table(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Lines whose carried exchange-rate values differ from the published rate row."""
    carried = lines.where(F.col("CurrencyRateID").isNotNull()).select(
        *LINE_KEY, "CurrencyRateID", *[F.col(c).alias(f"_l_{c}") for c in RATE_COLUMNS]
    )
    table = rates.select("CurrencyRateID", F.lit(True).alias("_known"), *RATE_COLUMNS)
    joined = carried.join(table, "CurrencyRateID", "left")
    checks = {c: ~F.coalesce(F.col(f"_l_{c}") == F.col(c), F.lit(False)) for c in RATE_COLUMNS}
    mismatched = F.when(F.col("_known").isNull(), F.array(F.lit("missing"))).otherwise(_sorted_reasons(checks))
    return joined.select(*LINE_KEY, "CurrencyRateID", mismatched.alias("mismatched")).where(F.size("mismatched") > 0)


def run_rate_check_against_table(spark, source_dir):
    return rate_check_against_table(open_lines(spark, source_dir), read_source(spark, source_dir, "currency_rates"))


def orphan_references(extract: DataFrame, products: DataFrame, territories: DataFrame, rates: DataFrame) -> DataFrame:
    """Ids on extract rows that the reference tables lack, with the rows carrying them.

    Rows are counted per id first, so only one small row per id meets the reference keys.
    """
    parts = []
    for kind, column, table in [("product", "ProductID", products), ("territory", "TerritoryID", territories),
                                ("currency_rate", "CurrencyRateID", rates)]:
        counts = extract.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        known = table.select(F.col(column).alias("id"))
        parts.append(counts.join(known, "id", "left_anti").select(F.lit(kind).alias("kind"), "id", "rows"))
    return reduce(DataFrame.unionByName, parts)


def run_orphan_references(spark, source_dir):
    return orphan_references(
        read_extract_table(spark, source_dir), read_source(spark, source_dir, "products"),
        read_source(spark, source_dir, "territories"), read_source(spark, source_dir, "currency_rates"),
    )


DRIFT_COLUMNS = ["ProductName", "ProductNumber", "MakeFlag", "FinishedGoodsFlag", "Color", "Size", "Weight",
                 "SizeUnitMeasureCode", "WeightUnitMeasureCode", "ListPrice", "SellStartDate", "SellEndDate",
                 "DiscontinuedDate"]


def product_attribute_drift(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and attribute, the current lines whose value differs from the catalog."""
    line_side = lines.select("ProductID", *[F.col(c).alias(f"_l_{c}") for c in DRIFT_COLUMNS])
    joined = line_side.join(products.select("ProductID", *DRIFT_COLUMNS), "ProductID")
    differing = _sorted_reasons({c: ~F.col(f"_l_{c}").eqNullSafe(F.col(c)) for c in DRIFT_COLUMNS})
    exploded = joined.select("ProductID", F.explode(differing).alias("column_name"))
    return exploded.groupBy("ProductID", "column_name").agg(F.count(F.lit(1)).alias("lines"))


def run_product_attribute_drift(spark, source_dir):
    return product_attribute_drift(open_lines(spark, source_dir), read_source(spark, source_dir, "products"))


def territory_currency_conflicts(lines: DataFrame) -> DataFrame:
    """Territories whose current lines resolve to two or more local currencies."""
    per_territory = lines.groupBy("TerritoryID").agg(
        F.array_sort(F.collect_set(local_currency(F.col("ToCurrencyCode")))).alias("currencies"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_territory.where(F.size("currencies") >= 2)


def run_territory_currency_conflicts(spark, source_dir):
    return territory_currency_conflicts(open_lines(spark, source_dir))


def daily_rate_calendar(rates: DataFrame, until) -> DataFrame:
    """For each currency and day, the latest published rate on or before that day.

    Built from the rate table alone (currencies x days, independent of the
    order volume): each rate row covers the days up to the next row's date,
    and the last one runs to ``until``.
    """
    from pyspark.sql import Window

    dated = rates.select("ToCurrencyCode", F.to_date("CurrencyRateDate").alias("rate_date"), "AverageRate")
    nxt = F.lead("rate_date").over(Window.partitionBy("ToCurrencyCode").orderBy("rate_date"))
    spans = dated.withColumn("_end", F.coalesce(F.date_sub(nxt, 1), F.lit(until).cast("date")))
    return spans.where(F.col("_end") >= F.col("rate_date")).select(
        "ToCurrencyCode", F.explode(F.sequence("rate_date", "_end")).alias("day"), "rate_date", "AverageRate"
    )


def missing_rate_asof_fill(lines: DataFrame, territories: DataFrame, rates: DataFrame) -> DataFrame:
    """Rates for foreign-currency lines that carry none: the latest published on or before the order date."""
    foreign = territories.where(F.col("CurrencyCode") != F.lit(BASE_CURRENCY)).select("TerritoryID", "CurrencyCode")
    needing = lines.where(F.col("AverageRate").isNull()).join(foreign, "TerritoryID").select(
        *LINE_KEY, "CurrencyCode", F.to_date("OrderDate").alias("_day"), "TotalDue"
    )
    until = needing.agg(F.max("_day")).first()[0]
    if until is None:
        until = "1970-01-01"
    calendar = daily_rate_calendar(rates, until)
    filled = needing.join(
        calendar,
        (needing.CurrencyCode == calendar.ToCurrencyCode) & (needing._day == calendar.day),
        "left",
    )
    from ordermart.functions.money import exact_product

    return filled.select(
        *LINE_KEY, "CurrencyCode", "rate_date", "AverageRate",
        round_money(exact_product(F.col("TotalDue"), F.col("AverageRate"))).alias("TotalDueLocalCurrency"),
    )


def run_missing_rate_asof_fill(spark, source_dir):
    return missing_rate_asof_fill(
        open_lines(spark, source_dir), read_source(spark, source_dir, "territories"),
        read_source(spark, source_dir, "currency_rates"),
    )
