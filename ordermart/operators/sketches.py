"""Heavy hitters with a mergeable Misra-Gries summary.

Each task keeps at most ``counters`` weighted counters: when more keys are
present, the (counters+1)-th largest weight is subtracted from all and
non-positive counters are dropped.  Summaries of all tasks are summed by key.
Every estimate undercounts by at most total_weight / (counters + 1), and
every key heavier than that bound is present.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, weight: str, counters: int) -> DataFrame:
    """Approximate weight per key (``key``, ``estimate``) from per-task summaries."""

    def reduce_to(weights, size):
        if len(weights) <= size:
            return weights
        ordered = weights.sort_values(ascending=False)
        kept = ordered.iloc[:size] - ordered.iloc[size]
        return kept[kept > 0]

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        for batch in batches:
            local = batch.groupby(key)[weight].sum()
            summary = reduce_to(summary.add(local, fill_value=0), counters)
        if len(summary):
            yield pd.DataFrame({key: summary.index.astype("int64"), "estimate": summary.values.astype("int64")})

    partial = df.select(key, weight).where(F.col(key).isNotNull()).mapInPandas(
        summarize, f"{key} bigint, estimate bigint"
    )
    return partial.groupBy(key).agg(F.sum("estimate").cast("long").alias("estimate"))
