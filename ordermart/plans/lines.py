"""Current order lines: the latest delivered version of every line key.

Every report starts here.  In production the bronze table already holds these
rows; from a raw extract they are derived with one keyed shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import round_money
from ordermart.operators.segment import segment_of
from ordermart.operators.versions import latest_per_key, side_by_side
from ordermart.rules import LINE_KEY, VERSION_ORDER
from ordermart.sources.extract import read_source


def current_lines(extract: DataFrame) -> DataFrame:
    """One whole row per line key: the highest batch_id, then the highest extract_seq."""
    return latest_per_key(side_by_side(extract, LINE_KEY[0]), LINE_KEY, VERSION_ORDER)


def with_segment(lines: DataFrame) -> DataFrame:
    """Add ``segment``: 'B2C' for the exact consumer person type, 'B2B' otherwise."""
    return lines.withColumn("segment", segment_of(F.col("PersonType")))


def line_revenue() -> F.Column:
    """LineTotal rounded to cents, half away from zero, as an exact decimal."""
    return round_money(F.col("LineTotal"))


def order_date() -> F.Column:
    return F.to_date(F.col("OrderDate"))


def read_extract_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "order_extract")


def open_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current lines of the extract stored in ``source_dir``."""
    return current_lines(read_extract_table(spark, source_dir))
