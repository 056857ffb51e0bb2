"""Phrases whose words belong together, by mining a sample and then counting exactly (Toivonen's method).

A phrase is frequent only if all phrases inside it are.  A sample of the
documents proposes phrases.  One pass over all documents then counts these and
their negative border: phrases that were not proposed although all phrases
inside them were.  Any other frequent phrase has a frequent one of the border
inside it, which the sample missed.  So the next pass also counts everything
around these, and with that nothing is missing.  The sample decides how much
the passes have to count, never what is found.

Proposed phrases are kept as a table of bits, one per hash value, whose size is
fixed however large the corpus is.  Phrases that share a bit are counted without
need, and none is left out.  The last pass counts phrases by their words, so
that shared hashes change no count.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import shared_dir

MAX_WORDS = 4
BITS = 27
BLOCK_BYTES = 1 << 20
SAMPLE = 0.03
SPREAD = 256
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _ENDS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(_ENDS))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_NUMBERS = np.arange(1, 257, dtype=np.uint64) * _STEP


def pieces(text: bytes) -> Iterator[bytes]:
    """A text in lower case, in parts of bounded size that no phrase crosses, with ``.`` wherever a phrase must end."""
    text = text.translate(_PLAIN)
    start = 0
    while start < len(text):
        end = text.find(b".", start + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = keys >> np.uint64(64 - BITS)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and of its inverse, modulo 2 ** 64."""
    return tuple(np.multiply.accumulate(np.full(size, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


class Block:
    """The phrases of a block of texts: for each length less one, the hash at every word and whether a phrase fits there."""

    def __init__(self, parts: list[bytes], langs: list[int]):
        self.text = b".".join(parts)
        data = np.frombuffer(self.text, np.uint8)
        ends = data == ord(".")
        edges = np.flatnonzero(np.diff(~ends & (data != ord(" ")) & (data != ord("\t")), prepend=False, append=False))
        self.begin, self.end = edges[::2], edges[1::2]
        self.langs = np.array(langs)[np.searchsorted(np.cumsum([len(part) + 1 for part in parts]), self.begin, "right")]
        # A word's hash is the sum of its bytes' numbers, each times the power of its place, taken from running totals.
        powers, inverse = _powers(1 << len(data).bit_length())
        totals = np.append(np.uint64(0), np.cumsum(_NUMBERS[data] * powers[: len(data)]))
        word = (totals[self.end] - totals[self.begin]) * inverse[self.begin]
        word = (word ^ word >> np.uint64(32)) * _STEP
        piece = np.cumsum(ends)[self.begin]
        self.keys = [(self.langs.view(np.uint64) * _STEP + word) * _STEP]
        self.fits = [np.ones(len(word), bool)]
        for k in range(1, MAX_WORDS):
            self.keys.append((self.keys[-1] + _ahead(word, k)) * _STEP)
            self.fits.append(np.append(piece[k:] == piece[:-k], np.zeros(min(k, len(word)), bool)))

    def bordered(self, proposed: np.ndarray | None) -> Iterator[np.ndarray]:
        """For each length, the starts of phrases whose inner phrases are all proposed; None proposes every phrase."""
        starts = np.flatnonzero(self.fits[0])
        for k in range(MAX_WORDS):
            yield starts
            if k + 1 == MAX_WORDS:
                return
            inner = np.zeros(len(self.fits[0]) + 1, bool)
            inner[starts if proposed is None else starts[has(proposed, self.keys[k][starts])]] = True
            starts = np.flatnonzero(inner[:-1] & inner[1:] & self.fits[k + 1])

    def frequent(self, found: np.ndarray, missed: np.ndarray) -> Iterator[np.ndarray]:
        """For each length, the starts of phrases that were found, or that have a missed one inside and only found words."""
        starts = np.flatnonzero(self.fits[0])
        common, around = np.zeros((2, len(self.fits[0])), bool)
        common[starts] = has(found, self.keys[0][starts])
        fits = common
        for k in range(MAX_WORDS):
            if k:
                fits = fits & _ahead(common, k)
                around = around | _ahead(around, 1)
            starts = np.flatnonzero(fits & self.fits[k])
            keys = self.keys[k][starts]
            yield starts[around[starts] | has(found, keys)]
            around[starts[has(missed, keys)]] = True


def _ahead(values: np.ndarray, k: int) -> np.ndarray:
    return np.append(values[k:], np.zeros(min(k, len(values)), values.dtype))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, dict[int, str]]]:
    """The texts in blocks, with the languages by their hashes."""
    parts, langs, names, size = [], [], {}, 0
    for batch in batches:
        for text, lang, code in zip(*batch.columns, strict=True):
            names[code.as_py()] = lang.as_py()
            for part in pieces(text.as_py()):
                parts.append(part)
                langs.append(code.as_py())
                size += len(part)
                if size >= BLOCK_BYTES:
                    yield Block(parts, langs), names
                    parts, langs, size = [], [], 0
    if parts:
        yield Block(parts, langs), names


def frequent_phrases(rows: DataFrame, proposed: np.ndarray | None, min_count: int) -> np.ndarray:
    """One pass over the texts: the bits of the proposed phrases and their border that occur at least ``min_count`` times."""
    table = rows.sparkSession.sparkContext.broadcast(proposed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _ in _blocks(batches):
            for keys, starts in zip(block.keys, block.bordered(table.value), strict=True):
                different, times = np.unique(keys[starts], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(different.view(np.int64)), pa.array(times)], ["key", "times"])

    place = F.shiftrightunsigned("key", 64 - BITS) + 1
    totals = rows.mapInArrow(count, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
    maps = totals.where(F.col("times") >= min_count).groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(1 << BITS - 3, np.uint8)
    for row in maps.collect():  # at most 2 ** BITS bits
        start = (row["bucket"] - 1) * len(row["bits"])
        bits[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    table.destroy()
    return bits


def count_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 30, sample: float = SAMPLE
) -> DataFrame:
    """(lang, words, phrase, times) of every phrase of up to four words that a language has ``min_count`` times or more.

    A language's number of words is the row with 0 words.  Phrases end at
    punctuation and line breaks; overlapping occurrences all count.  A null text is empty,
    a null language is ``und``.
    """
    lang = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("code"))
    least = max(1, int(min_count * sample - 2 * (min_count * sample) ** 0.5))  # low enough to miss few
    proposed = frequent_phrases(rows.sample(sample, seed=1), None, least)
    found = frequent_phrases(rows, proposed, min_count)
    tables = docs.sparkSession.sparkContext.broadcast((found, found & ~proposed))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, names in _blocks(batches):
            codes, totals = np.unique(block.langs, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[c] for c in codes.tolist()], pa.string()), pa.array(np.zeros(len(codes), np.int32)),
                 pa.array([""] * len(codes), pa.string()), pa.array(totals)], ["lang", "words", "phrase", "times"])
            for k, starts in enumerate(block.frequent(*tables.value)):
                _, first, times = np.unique(block.keys[k][starts], return_index=True, return_counts=True)
                starts = starts[first]
                spans = zip(block.begin[starts].tolist(), block.end[starts + k].tolist(), strict=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([names[c] for c in block.langs[starts].tolist()], pa.string()),
                    pa.array(np.full(len(starts), k + 1, np.int32)),
                    pa.array([b" ".join(block.text[begin:end].split()) for begin, end in spans], pa.binary()).cast(pa.string()), pa.array(times),
                ], ["lang", "words", "phrase", "times"])

    spelled = rows.mapInArrow(spell, "lang string, words int, phrase string, times long")
    totals = spelled.groupBy("lang", "words", "phrase").agg(F.sum("times").alias("times"))
    return totals.where((F.col("times") >= min_count) | (F.col("words") == 0))


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 30, top: int = 2000, sample: float = SAMPLE
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's ``top`` phrases of two to four words.

    A phrase that occurs ``a`` times is cut in two where its parts, with ``l``
    and ``r`` occurrences, belong together least: ``score`` is 2,000,000 times
    a / (l + r), rounded down.  Phrases that occur at least four fifths of the time
    inside one longer phrase are left out.  ``n`` is the language's number of
    words.  An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    known = count_phrases(docs, text, lang, min_count, sample).checkpoint()
    longer = known.where("words >= 2").withColumn("parts", F.split("phrase", " "))

    def part(start, size):
        return F.array_join(F.slice("parts", start, size), " ")

    cuts = longer.select("lang", "words", "phrase", F.col("times").alias("a"), "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "words", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    score = F.expr("cast(2000000 * cast(a as decimal(20)) div (cast(l as decimal(20)) + r) as bigint)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # Every phrase inside a longer one, with the most that a longer one occurs.
    inner = longer.where("words > 2").select("lang", "times", "parts", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "times", "parts", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    around = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("times").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        "around is null or 100 * cast(around as decimal(20)) < 80 * cast(a as decimal(20))")
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # The best of each share first, so that no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))
    best = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    n = known.where("words = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(n, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
