"""Keys that name one row each, for documents whose own ids may repeat or be missing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ordermart.session import new_run_dir

ROW = "_row_key"


def with_row_keys(docs: DataFrame, key: str = "doc_id", numbers: bool = False) -> DataFrame:
    """The documents with a column ``ROW`` that is unique, never null, and in the order of ``key``.

    Where ``key`` itself is unique and never null, it is the row key, unless
    ``numbers`` asks for integers and it is of another type.  Otherwise the rows
    are numbered in its order, nulls last, and written, for numbers would change
    when rows are read again.  A column that is already named ``ROW`` is replaced.
    """
    unclear = docs.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where((F.col("_rows") > 1) | F.col(key).isNull())
    if (not numbers or isinstance(docs.schema[key].dataType, IntegralType)) and unclear.isEmpty():
        return docs.withColumn(ROW, F.col(key))
    spread = F.xxhash64(*[name for name, kind in docs.dtypes if "map<" not in kind])
    folder = new_run_dir(docs.sparkSession, "row_keys")
    docs.orderBy(F.col(key).asc_nulls_last(), spread).withColumn(ROW, F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)
