"""Keyed merges expressed as joins, for Parquet tables without MERGE INTO."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.versions import latest_per_key


class DuplicateSourceKeys(ValueError):
    """Raised when an upsert source holds a key twice and no order says which row wins."""


def key_condition(left: DataFrame, right: DataFrame, keys: list, null_safe: bool):
    """Join condition on ``keys``; with ``null_safe`` a NULL key matches a NULL key."""
    parts = [
        left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        for k in keys
    ]
    return reduce(lambda a, b: a & b, parts)


def upsert(target: DataFrame, source: DataFrame, keys: list, order: list = None,
           null_safe: bool = False) -> DataFrame:
    """Rows of ``target`` whose key ``source`` lacks, plus every ``source`` row.

    A matched row is replaced whole, NULLs included.  When ``order`` is given,
    the source is first reduced to its highest-ordered row per key; without it
    a repeated source key raises :class:`DuplicateSourceKeys`.
    """
    if order is not None:
        source = latest_per_key(source, keys, order)
    else:
        repeated = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
        if repeated:
            raise DuplicateSourceKeys(f"source repeats a key of {keys}")
    source_keys = source.select(*keys)
    kept = target.join(source_keys, key_condition(target, source_keys, keys, null_safe), "left_anti")
    return kept.unionByName(source)


def upsert_latest(target: DataFrame, source: DataFrame, keys: list, order: list) -> DataFrame:
    """Merge where the highest ``order`` wins whichever side it is on.

    Commutative and idempotent: applying batches in any grouping, again, or
    after a partial failure gives the same rows.
    """
    return latest_per_key(target.unionByName(source), keys, order)


def insert_missing(target: DataFrame, source: DataFrame, keys: list, null_safe: bool = True) -> DataFrame:
    """The ``source`` rows whose key the target does not hold yet (insert-only merge).

    Only the target's key columns are read.  With ``null_safe`` a NULL key is
    matched like any value, so reloading never inserts it twice.
    """
    target_keys = target.select(*keys)
    return source.join(target_keys, key_condition(source, target_keys, keys, null_safe), "left_anti")
