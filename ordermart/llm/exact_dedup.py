"""Exact duplicates of documents by progressive refinement.

Texts are equal when they are identical after each run of ASCII white space
is replaced by one space.  Documents are grouped by the length of that
normalised text and, within a length, by a hash of its first characters; only
documents whose group has company are read in full and hashed with SHA-256.  All steps
are aggregates and joins on short keys: copies of one text combine before the
shuffle, however many there are.  The groups are written before rows are
joined to them, which lets adaptive execution split a join partition that a
much-copied text makes large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.row_keys import ROW, with_row_keys
from ordermart.session import shared_dir

PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """The text by which documents are compared; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lower-case hex digits."""
    return F.sha2(normalised(text).cast("binary"), 256)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """(key, columns in ``carry``, keep_id, group_size, kept) of every document.

    Of equal texts the row with the smallest key stays.  Null, empty and
    missing texts are equal to each other; an empty table gives no rows.  Keys
    may repeat or be null: every row gives one row, and one row of each text is
    kept, one with a key if there is any.  Columns not named are ignored.
    """
    shared_dir(docs.sparkSession)
    others = {f"_carry{i}": name for i, name in enumerate(carry)}
    named = docs.select(
        F.col(key).alias("_key"), F.col(text).alias("_text"), *[F.col(name).alias(own) for own, name in others.items()]
    )
    rows = with_row_keys(named, "_key").withColumnRenamed(ROW, "_id")
    plain = normalised(F.col("_text"))
    sketched = rows.select("_id", "_key", *others, plain.alias("_plain")).select(
        "_id", "_key", *others, F.length("_plain").alias("_length"),
        F.xxhash64(F.left("_plain", F.lit(PREFIX_CHARS))).alias("_prefix"),
    ).checkpoint()
    alike = sketched.groupBy("_length", "_prefix").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    alike = alike.checkpoint()
    by_prefix = sketched.select("_id", "_length", "_prefix").join(alike, ["_length", "_prefix"], "left_semi")
    full = rows.select("_id", "_key", "_text").join(by_prefix, "_id")
    full = full.select("_id", "_key", "_length", text_digest(F.col("_text")).alias("_digest")).checkpoint()
    groups = (
        full.groupBy("_length", "_digest")
        .agg(F.min("_id").alias("_first"), F.min_by("_key", "_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .checkpoint()
    )
    repeated = full.join(groups, ["_length", "_digest"]).select("_id", "_first", "keep_id", "group_size")
    return (
        sketched.select("_id", "_key", *others)
        .join(repeated, "_id", "left")
        .select(
            F.col("_key").alias(key),
            *[F.col(own).alias(name) for own, name in others.items()],
            F.when(F.col("_first").isNull(), F.col("_key")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            F.coalesce(F.col("_first") == F.col("_id"), F.lit(True)).alias("kept"),
        )
    )
