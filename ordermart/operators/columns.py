"""Column clean-up: drop and fill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, names: list) -> DataFrame:
    """Remove the listed columns; names that are not columns are ignored."""
    return df.drop(*names)


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULL with a per-column default of the column's own type; absent columns are skipped."""
    types = dict((f.name, f.dataType) for f in df.schema)
    return df.withColumns(
        {
            name: F.coalesce(F.col(name), F.lit(value).cast(types[name]))
            for name, value in defaults.items()
            if name in types
        }
    )
