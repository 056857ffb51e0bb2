"""Near-duplicate groups of documents by SimHash fingerprints.

A document's fingerprint takes each bit from the majority of its word
shingles' 64-bit hashes.  Documents are linked when their fingerprints differ
in at most ``max_bits`` bits, and a group is everything reachable over links.

How links are found: equal fingerprints first collapse into one row, however
many copies a text has.  The 64 bits are then cut into ``max_bits + 2`` blocks;
two fingerprints within the distance agree on at least two of them, so each
pair of blocks is a join key and joined pairs are verified by their Hamming
distance.  A key that very many fingerprints share (variants of one template)
would yield pairs in the square of its size.  Its members take another exact
way instead: every fingerprint lists the values at half the distance from it,
and two fingerprints within the distance have such a value in common, which
needs one row per value and no pairs.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.graph import connected_components

SEED = 42
CROWDED = 64
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of one text.

    A-Z is lower-cased and words are runs without ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words (or
    null) has fingerprint 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, simhash) of every document; ``simhash`` is the fingerprint's bits as a signed long."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            bits = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], [key, "simhash"])

    rows = docs.select(key, text)
    return rows.mapInArrow(score, f"`{key}` {rows.schema[key].dataType.simpleString()}, simhash long")


def _block_keys(bits: Column, max_bits: int) -> Column:
    """One struct (choice, value) for each choice of blocks that close fingerprints may agree on."""
    count = max_bits + 2
    edges = [64 * i // count for i in range(count + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(count)]
    choices = [a | b for a, b in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in choices]
    return F.array(
        *[
            F.struct(F.lit(i).cast("short").alias("choice"), bits.bitwiseAND(F.lit(m)).alias("value"))
            for i, m in enumerate(signed)
        ]
    )


def _values_around(bits: Column, distance: int) -> Column:
    """All values that differ from ``bits`` in at most ``distance`` bits."""
    flips = [sum(1 << b for b in some) for n in range(distance + 1) for some in combinations(range(64), n)]
    signed = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in flips])
    return F.transform(signed, lambda flip: bits.bitwiseXOR(flip))


def close_links(heads: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """Links (left, right) that connect all distinct fingerprints within ``max_bits`` bits of each other.

    ``heads`` has one row per fingerprint: (head, simhash).  Directly close
    pairs may be linked through a shared neighbour's smallest head rather than
    to each other; the groups are the same.  ``max_bits`` must be even, so that
    half of it is a whole number of bits.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    keyed = heads.select("head", "simhash", F.explode(_block_keys(F.col("simhash"), max_bits)).alias("block"))
    sizes = keyed.groupBy("block").agg(F.count(F.lit(1)).alias("members"))
    large = sizes.where(F.col("members") > crowded).select("block")
    small = keyed.join(large, "block", "left_anti")
    pairs = (
        small.alias("l")
        .join(small.alias("r"), "block")
        .where("l.head < r.head")
        .where(F.bit_count(F.col("l.simhash").bitwiseXOR(F.col("r.simhash"))) <= max_bits)
        .select(F.col("l.head").alias("left"), F.col("r.head").alias("right"))
    )
    around = (
        keyed.join(large, "block", "left_semi")
        .select("head", "simhash")
        .distinct()
        .select("head", F.explode(_values_around(F.col("simhash"), max_bits // 2)).alias("value"))
    )
    lowest = around.groupBy("value").agg(F.min("head").alias("low"), F.count(F.lit(1)).alias("near")).where("near > 1")
    shared = around.join(lowest, "value").where("head != low")
    return pairs.unionAll(shared.select(F.col("low").alias("left"), F.col("head").alias("right")))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, fingerprint, component_id) of every document.

    ``fingerprint`` is 16 lower-case hex digits and ``component_id`` the
    smallest key of the document's group, its own when nothing is close.
    Null, empty and blank texts have fingerprint zero and are linked like any
    other; an empty table gives no rows.  Keys must be unique and not null;
    other columns are ignored.
    """
    marked = fingerprints(docs, shingle_words, key, text).checkpoint()
    heads = marked.groupBy("simhash").agg(F.min(key).alias("head"))
    groups = connected_components(close_links(heads.checkpoint(), max_bits), "left", "right")
    heads = heads.join(groups.withColumnRenamed("node", "head"), "head", "left")
    heads = heads.select("simhash", F.coalesce("group_id", "head").alias("component_id"))
    return marked.join(heads, "simhash").select(
        key, F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
