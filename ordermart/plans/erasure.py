"""Erasing personal data: customers who stopped ordering keep their keys and sales figures, nothing that names them.

Every stored layer is rewritten, from the landed files to the customer
dimensions, so that no later refresh brings a value back.  A table's rewritten
rows are staged in full before they replace the old ones, whose files Spark then
deletes; a stopped erasure is finished when it is started again.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans.bronze import BLOCK
from ordermart.plans.refresh import refresh, table_paths
from ordermart.plans.silver import PHONE_COLUMNS
from ordermart.rules import SURVEY_COLUMNS
from ordermart.session import new_run_dir
from ordermart.sources.extract import read_source
from ordermart.sources.landing import land
from ordermart.sources.tables import publish_leftovers, read_table, stage_and_replace

RETENTION_DAYS = 730
PERSONAL = [
    "Title", "FirstName", "MiddleName", "LastName", "Suffix", "CreditCardApprovalCode", "Comment", "AdditionalContactInfo",
    "Demographics", *PHONE_COLUMNS, *SURVEY_COLUMNS,
]


def lapsed_customers(landing: DataFrame, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Customers whose last order is more than ``retention_days`` before the latest of all."""
    last = landing.groupBy("CustomerID").agg(F.max(F.to_date("OrderDate")).alias("_last"))
    latest = last.agg(F.max("_last")).first()[0]
    if latest is None:
        return last.select("CustomerID").where("false")
    return last.where(F.col("_last") < F.lit(latest - timedelta(days=retention_days))).select("CustomerID")


def erase(rows: DataFrame, lapsed: DataFrame) -> DataFrame:
    """The rows with every personal column NULL for lapsed customers."""
    personal = [c for c in rows.columns if c in PERSONAL]
    # Ids alone, which every task can hold; so the rows stay where they are.
    marked = rows.join(F.broadcast(lapsed.withColumn("_lapsed", F.lit(True))), "CustomerID", "left")
    blank = {c: F.when(F.col("_lapsed").isNull(), F.col(c)) for c in personal}
    return marked.withColumns(blank).select(*rows.columns)


def erase_lapsed_customers(spark: SparkSession, landing_path: str, root: str, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Erase lapsed customers from the landed files and every table of a lake; returns each table's rows and erased rows.

    Only tables, and blocks of orders in them, that still hold a value are rewritten.
    """
    stored = table_paths(root)
    tables = {"landing": landing_path} | {n: p for n, p in stored.items() if "." not in n or n.endswith("Dim_Customer")}
    # Written, for the landing it follows from is rewritten below.
    folder = new_run_dir(spark, "lapsed_customers")
    publish_leftovers(spark, landing_path, [])
    lapsed_customers(read_table(spark, landing_path), retention_days).write.parquet(folder)
    lapsed = F.broadcast(read_table(spark, folder))
    counts = []
    for name, path in tables.items():
        blocks = [BLOCK] if BLOCK in read_table(spark, path).columns else []
        publish_leftovers(spark, path, blocks)
        rows = read_table(spark, path)
        personal = F.coalesce(*[F.col(c).cast("string") for c in rows.columns if c in PERSONAL]).isNotNull()
        held = rows.where(personal).join(lapsed, "CustomerID", "left_semi")
        if blocks:
            touched = [row[0] for row in held.select(BLOCK).distinct().collect()]
            rows = rows.where(F.col(BLOCK).isin(touched))
        if touched if blocks else not held.isEmpty():
            stage_and_replace(erase(rows, lapsed), path, blocks)
        after = read_table(spark, path).select("CustomerID").join(lapsed.withColumn("_lapsed", F.lit(True)), "CustomerID", "left")
        counts.append((name, *after.agg(F.count(F.lit(1)), F.count("_lapsed")).first()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint, erased_rows bigint")


def run_erase_lapsed_customers(spark, source_dir):
    """Land a copy of the extract, build every table from it, and erase lapsed customers from all of them."""
    root = new_run_dir(spark, "erase_lapsed_customers")
    land(read_source(spark, source_dir, "order_extract"), f"{root}/landing")
    refresh(spark, f"{root}/landing", root)
    return erase_lapsed_customers(spark, f"{root}/landing", root)
