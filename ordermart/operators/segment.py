"""Split rows into the consumer and business segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.rules import B2B, B2C, CONSUMER_PERSON_TYPE


def is_consumer(person_type: Column) -> Column:
    """True for the exact consumer code, False otherwise (NULL included)."""
    return person_type.eqNullSafe(F.lit(CONSUMER_PERSON_TYPE))


def segment_of(person_type: Column) -> Column:
    """'B2C' for consumer lines, 'B2B' for every other line, NULL person types included."""
    return F.when(is_consumer(person_type), F.lit(B2C)).otherwise(F.lit(B2B))
