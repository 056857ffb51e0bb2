"""Code lookups written as CASE expressions, so Catalyst can fold and push them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(col: Column, mapping: dict, default=None) -> Column:
    """Map exact values of ``col`` through ``mapping``; anything else, NULL included, is ``default``."""
    expr = None
    for key, value in mapping.items():
        expr = (F.when if expr is None else expr.when)(col == F.lit(key), F.lit(value))
    return expr.otherwise(F.lit(default))
