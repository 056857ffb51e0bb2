"""Training documents that contain benchmark items.

The benchmark's items form a small inverted index with BM25 weights, and every
passage of every document is a query against it.  Weights are divided by the
item's score for its own text, so a passage scores 1 for an item when it holds
all of its words, and one threshold serves all items.

Block-max WAND finds every item at or above the threshold without scoring the
others: postings are kept in blocks with their largest weight, and items whose
blocks cannot reach the threshold together are skipped.  Before that, a bound
from the rarer words alone sorts out the passages that need no search at all,
which are nearly all: an item's commonest words, up to half the threshold, can
be taken for present, and the rest must then come from its other words.

A retrieved item counts only when its question and its answer are there too:
most of their word shingles must occur in the passage.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
MIN_SCORE = 0.6
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
MIN_ANSWER_OVERLAP = 0.5
POSTING_BLOCK = 64
INDEX_BYTES = 32 << 20
BOUND_CELLS = 1 << 22
_SPACES = bytes(32 if chr(c) in string.punctuation else c for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return (text or "").lower().encode().translate(_SPACES).split()


def shingles_of(words: Sequence, size: int = SHINGLE_WORDS) -> set[tuple]:
    """The distinct word shingles; fewer words than a shingle are one."""
    if len(words) <= size:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(size)), strict=False))


class Collection(NamedTuple):
    """What the weight of a word depends on: all items' number and lengths, and how many of them hold each word."""

    items: int
    mean_length: float
    longest: int
    spread: dict[bytes, int]

    @classmethod
    def of(cls, counts: list[Counter]) -> "Collection":
        lengths = [c.total() for c in counts]
        spread = Counter(word for c in counts for word in c)
        return cls(len(counts), sum(lengths) / max(1, len(lengths)), max(lengths, default=1), spread)


class ItemIndex:
    """Inverted index of benchmark items: (id, question, answer) each.

    Where the items are part of a larger benchmark, ``whole`` describes all of it.
    """

    def __init__(
        self, items: list[tuple[object, str | None, str | None]], min_score: float = MIN_SCORE,
        whole: Collection | None = None,
    ):
        texts = [(key, words_of(question), words_of(answer)) for key, question, answer in items]
        texts = [t for t in texts if t[1] or t[2]]
        self.keys = [key for key, _, _ in texts]
        self.min_score = min_score
        counts = [Counter(question + answer) for _, question, answer in texts]
        size, mean, self.longest, spread = whole or Collection.of(counts)
        self.terms = {word: i for i, word in enumerate(sorted(set().union(*counts)))}
        postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        rare: list[tuple[int, int, float]] = []  # term, item, share
        self.needed = np.zeros(len(texts))
        for item, count in enumerate(counts):
            weights = {
                word: math.log(1 + (size - spread[word] + 0.5) / (spread[word] + 0.5))
                * n * (K1 + 1) / (n + K1 * (1 - B + B * count.total() / mean))
                for word, n in count.items()
            }
            total, left_out = sum(weights.values()), 0.0
            for word in sorted(weights, key=lambda w: (-spread[w], w)):
                share = weights[word] / total
                postings[self.terms[word]].append((item, share))
                if left_out + share <= min_score / 2 and not self.needed[item]:
                    left_out += share
                else:
                    self.needed[item] = min_score - left_out - 1e-9
                    rare.append((self.terms[word], item, share))
        rare.sort()
        self.rare_start = np.searchsorted([term for term, _, _ in rare], np.arange(len(self.terms) + 1))
        self.rare_item = np.array([item for _, item, _ in rare], np.int64)
        self.rare_share = np.array([share for _, _, share in rare])
        self.items = [[item for item, _ in p] for p in postings]
        self.shares = [[share for _, share in p] for p in postings]
        self.block_max = [
            [max(s[i : i + POSTING_BLOCK]) for i in range(0, len(s), POSTING_BLOCK)] for s in self.shares
        ]
        self.list_max = [max(blocks) for blocks in self.block_max]
        code = lambda words: [self.terms[w] for w in words]  # words as term numbers
        self.parts = [(shingles_of(code(question)), shingles_of(code(answer))) for _, question, answer in texts]

    def search(self, terms: Sequence[int]) -> list[tuple[int, float]]:
        """(item, score) of all items whose distinct ``terms`` reach the threshold, by block-max WAND."""
        least, found = self.min_score - 1e-9, []
        cursors = [[self.items[t][0], 0, t] for t in terms]  # the item it stands at, its place, the term
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for i, (_, _, term) in enumerate(cursors):
                bound += self.list_max[term]
                if bound >= least:
                    pivot = i
                    break
            if pivot is None:
                break
            target = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == target:
                pivot += 1
            blocks, leap = 0.0, None
            for cursor in cursors[: pivot + 1]:
                items = self.items[cursor[2]]
                block = cursor[1] // POSTING_BLOCK
                while items[min(len(items), (block + 1) * POSTING_BLOCK) - 1] < target:
                    block += 1
                    if block == len(self.block_max[cursor[2]]):
                        break
                else:
                    blocks += self.block_max[cursor[2]][block]
                    last = items[min(len(items), (block + 1) * POSTING_BLOCK) - 1]
                    leap = last if leap is None else min(leap, last)
            if blocks >= least:
                for cursor in cursors[: pivot + 1]:
                    self._advance(cursor, target)
                score = math.fsum(self.shares[t][place] for item, place, t in cursors[: pivot + 1] if item == target)
                if score >= least:
                    found.append((target, score))
                following = target + 1
            else:
                following = max(target, leap if leap is not None else target) + 1
                if pivot + 1 < len(cursors):
                    following = max(target + 1, min(following, cursors[pivot + 1][0]))
            for cursor in cursors[: pivot + 1]:
                self._advance(cursor, following)
            cursors = [cursor for cursor in cursors if cursor[0] is not None]
        return found

    def _advance(self, cursor: list, target: int) -> None:
        """Move a cursor to its first item at or after ``target``; it stands at None past the end."""
        items, place = self.items[cursor[2]], cursor[1]
        while place < len(items) and items[place] < target:
            end = (place // POSTING_BLOCK + 1) * POSTING_BLOCK
            place = end if end <= len(items) and items[end - 1] < target else place + 1
        cursor[0], cursor[1] = (items[place], place) if place < len(items) else (None, place)

    def promising(self, terms: np.ndarray) -> set[int]:
        """Numbers of the passages whose rarer words leave an item within reach; a passage is two steps long."""
        places = np.flatnonzero(terms >= 0)
        known = terms[places]
        counts = self.rare_start[known + 1] - self.rare_start[known]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        posting = np.repeat(self.rare_start[known], counts) + within
        step = np.repeat(places // self.longest, counts)
        found, size, steps = set(), len(self.keys), len(terms) // self.longest + 1
        some = min(steps, max(2, BOUND_CELLS // size))
        for first in range(0, steps, some):
            low, high = np.searchsorted(step, [first, first + some + 1])
            cells = (step[low:high] - first) * size + self.rare_item[posting[low:high]]
            bounds = np.bincount(cells, self.rare_share[posting[low:high]], (some + 1) * size).reshape(-1, size)
            found.update((np.flatnonzero((bounds[:-1] + bounds[1:] >= self.needed).any(axis=1)) + first).tolist())
        return found

    def matches(self, text: str | None) -> dict[int, tuple[float, float, float, int]]:
        """Per item found in a document: its best (score, question overlap, answer overlap, first word of the passage)."""
        words, found = words_of(text), {}
        terms = np.fromiter((self.terms.get(word, -1) for word in words), np.int64, len(words))
        for number in sorted(self.promising(terms)) if self.keys else ():
            start = number * self.longest
            passage = terms[start : start + 2 * self.longest].tolist()
            present = None
            for item, score in self.search(sorted({t for t in passage if t >= 0})):
                present = present or shingles_of(passage)
                question, answer = (self._overlap(part, passage, present) for part in self.parts[item])
                if question >= MIN_OVERLAP and answer >= MIN_ANSWER_OVERLAP:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0, 0)), (score, question, answer, start))
        return found

    @staticmethod
    def _overlap(part: set[tuple], passage: list[int], present: set[tuple]) -> float:
        """Share of a part's shingles that a passage holds; an absent part counts as held."""
        if not part:
            return 1.0
        size = len(next(iter(part)))
        return len(part & (present if size == SHINGLE_WORDS else shingles_of(passage, size))) / len(part)


def measure_items(entries: DataFrame, blocks: int) -> Iterator[Collection]:
    """The whole benchmark's figures for each of its ``blocks``, with the words that the block itself holds.

    ``entries`` has the columns _question, _answer and _block.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [words_of(q) + words_of(a) for q, a in zip(*(c.to_pylist() for c in batch.columns[:2]), strict=True)]
            distinct = pa.array([sorted(set(w)) for w in words], pa.list_(pa.binary()))
            sizes = pa.array([len(w) for w in words], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(2), sizes, distinct], ["block", "size", "words"])

    counted = entries.select("_question", "_answer", "_block").mapInArrow(count, "block int, size long, words array<binary>")
    counted = counted.where("size > 0").checkpoint()
    items, total, longest = counted.agg(F.count("size"), F.sum("size"), F.max("size")).first()
    spread = (
        counted.select("block", F.explode("words").alias("word"))
        .groupBy("word").agg(F.count("block").alias("n"), F.collect_set("block").alias("blocks"))
    )
    spread = spread.checkpoint() if blocks > 1 else spread
    for block in range(blocks):
        own = spread.where(F.array_contains("blocks", block)).select("word", "n").collect()
        yield Collection(items, (total or 0) / max(1, items), longest or 1, {bytes(word): n for word, n in own})


def contaminated_documents(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
    question: str = "question", answer: str = "answer", min_score: float = MIN_SCORE, index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """(key, item_key, score, question_overlap, answer_overlap, word) for every item that a document contains.

    ``word`` is where the best passage starts.  Items are indexed and sent to
    the workers in blocks of about ``index_bytes`` of text, with one pass over
    the documents for each, so a large benchmark needs more passes rather than
    more memory; weights come from all items, so the blocks change no result.
    An item without an answer is verified by its question alone; items and
    documents without words match nothing.  Ids may be of any type, repeat or
    be null: repeated documents are reported alike, repeated items once for
    each.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    entries = items.select(F.col(item_key).alias("_item"), F.col(question).alias("_question"), F.col(answer).alias("_answer"))
    size = entries.agg(F.sum(F.octet_length(F.concat_ws(" ", "_question", "_answer")))).first()[0] or 0
    blocks = size // index_bytes + 1
    entries = entries.withColumn("_block", F.pmod(F.xxhash64("_item", "_question", "_answer"), F.lit(blocks)).cast("int"))
    kinds = [f"{name} {frame.schema[name].dataType.simpleString()}" for frame, name in ((rows, "_key"), (entries, "_item"))]
    schema = ", ".join([*kinds, "score double, question_overlap double, answer_overlap double, word long"])

    def find(block: int, whole: Collection) -> DataFrame:
        own = entries.where(F.col("_block") == block).drop("_block").toArrow()
        item_kind = own.schema.field("_item").type
        texts = sorted((tuple(row.values()) for row in own.to_pylist()), key=repr)
        index = spark.sparkContext.broadcast(ItemIndex(texts, min_score, whole))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [
                    {"_key": k, "_item": index.value.keys[item], "score": score, "question_overlap": q,
                     "answer_overlap": a, "word": word}
                    for k, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                    for item, (score, q, a, word) in index.value.matches(t.as_py()).items()
                ]
                fields = [("_key", batch.schema.field(0).type), ("_item", item_kind)]
                fields += [(n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap")]
                yield pa.RecordBatch.from_pylist(found, pa.schema([*fields, ("word", pa.int64())]))

        return rows.mapInArrow(search, schema)

    found = reduce(DataFrame.unionAll, [find(i, whole) for i, whole in enumerate(measure_items(entries, blocks))])
    return found.withColumnsRenamed({"_key": key, "_item": item_key})
