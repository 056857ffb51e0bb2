"""Removal of passages that repeat across documents, by a depth-limited radix sort of all windows.

Every ``WINDOW``-byte string that starts somewhere in the corpus is a suffix
cut off at the depth that matters; windows that are equal to that depth are
the repeated passages.  They are sorted most significant digit first, and a
window leaves the sort as soon as its digits so far are its own:

1. A window's first digit is the smallest hash of the short grams inside it.
   Neighbouring windows mostly share it, so a run of them is one *segment* and
   counts once.  Each group of documents sends its digits to the buckets that
   the digits' top bits name; a digit met only once is done.
2. Segments whose digit is repeated send their bytes to its bucket, one copy
   of each distinct segment per group with the smallest document it is in.
   There the segments' windows are sorted to full depth, and every window that
   a smaller document holds too is marked.  The windows of a digit with very
   many segments take one more digit, their own hash, and are spread over all
   buckets.
3. Each group of documents collects the marks, covers the bytes of the marked
   windows, and cuts them out.

Work and memory of a task depend on ``GROUP_BYTES``, not on the corpus or on
how often a passage occurs.  Windows are compared by a 64-bit hash of their
bytes next to their digit.  Rows are put in order of their values wherever
answers are matched to questions, so a task that runs again on another
executor finds the same order.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.row_keys import ROW, with_row_keys

WINDOW = 50
GROUP_BYTES = 8 << 20
CROWDED = 4096
_GRAM = 16
_CHUNK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_DIGITS, _SEGMENTS, _WINDOWS = 0, 1, 2
_QUESTION = "bucket int, part int, kind int, data binary, sizes binary, owners binary"
_ANSWER = "part int, bucket int, kind int, data binary"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    values ^= values >> np.uint64(32)
    return values * _MIX


def _joined(left: np.ndarray, right: np.ndarray, left_size: int, right_size: int) -> np.ndarray:
    """Rolling hashes of ``left_size + right_size`` bytes from those of both parts."""
    count = min(len(left), len(right) - left_size)
    return left[:count] * np.uint64(pow(_BASE, right_size, 1 << 64)) + right[left_size : left_size + count]


def _hashes(data: np.ndarray, size: int) -> dict[int, np.ndarray]:
    """Hashes of the ``size`` bytes from each position on, and of every power of two below."""
    found = {1: data.astype(np.uint64) + np.uint64(1)}
    power = 1
    while power * 2 <= size:
        found[power * 2] = _joined(found[power], found[power], power, power)
        power *= 2
    whole, done = found[power], power
    while done < size:
        power = 1 << ((size - done).bit_length() - 1)
        whole, done = _joined(whole, found[power], done, power), done + power
    return found | {size: whole}


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


class Segments:
    """The windows of a group of documents, as runs that share their first digit.

    ``table`` has the documents' integer keys and their texts.  Per run:
    ``begin`` is the first window's position in ``data``, ``count`` its number
    of windows, ``owner`` its document's key, ``digit`` and ``same`` hashes of
    its first digit and of all its bytes.
    """

    def __init__(self, table: pa.Table, top_bits: int):
        table = table.sort_by(table.column_names[0])
        self.keys = table.column(0).to_numpy()
        texts = table.column(1).combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.binary())
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        blob = texts.buffers()[2]
        self.data = np.frombuffer(blob, np.uint8)[offsets[0] : offsets[-1]] if blob else np.empty(0, np.uint8)
        self.bounds = offsets - offsets[0]
        parts = [self._runs(start) for start in range(0, max(0, len(self.data) - WINDOW + 1), _CHUNK)]
        empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), *[np.empty(0, np.uint64)] * 2)
        self.begin, self.count, document, lowest, self.same = map(np.concatenate, zip(empty, *parts, strict=True))
        self.owner = self.keys[document]
        self.digit = _mixed(lowest) >> np.uint64(32 - top_bits)

    def _runs(self, start: int) -> tuple[np.ndarray, ...]:
        found = _hashes(self.data[start : start + _CHUNK + WINDOW - 1], WINDOW)
        whole, lowest = found[WINDOW], _lowest(_mixed(found[_GRAM]), WINDOW - _GRAM + 1)
        changes = np.flatnonzero(lowest[1:] != lowest[:-1]) + 1
        first, last = np.searchsorted(self.bounds, [start, start + len(whole)])
        begin = np.unique(np.concatenate([[0], changes, self.bounds[first:last] - start]))
        begin = begin[begin < len(whole)]
        document = np.searchsorted(self.bounds, begin + start, side="right") - 1
        end = np.minimum(np.append(begin[1:], len(whole)), self.bounds[document + 1] - start - WINDOW + 1)
        real = end > begin
        begin, end, document = begin[real], end[real], document[real]
        pieces = (end - begin + WINDOW - 1) // WINDOW  # first and last window then cover a piece's bytes
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(begin, pieces) + within * WINDOW
        end = np.minimum(np.repeat(end, pieces), begin + WINDOW)
        same = _mixed(whole[begin]) ^ (whole[end - 1] + (end - begin).astype(np.uint64))
        return begin + start, end - begin, np.repeat(document, pieces), lowest[begin], same

    def digits(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct digits in order, and how many segments have each."""
        return np.unique(self.digit, return_counts=True)

    def windows(self, chosen: np.ndarray) -> np.ndarray:
        """Positions of all windows of the chosen segments, one segment after the other."""
        count = self.count[chosen]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(self.begin[chosen], count) + within


class Candidates:
    """The segments of a group whose digit is repeated, in the order in which buckets are asked about them."""

    def __init__(self, own: Segments, marks: np.ndarray):
        state = marks[np.searchsorted(own.digits()[0], own.digit)] if len(own.digit) else np.empty(0, np.uint8)
        chosen = np.flatnonzero(state > 0)
        order = chosen[np.lexsort((own.begin[chosen], own.owner[chosen], own.same[chosen], own.digit[chosen]))]
        new = np.ones(len(order), bool)
        new[1:] = (own.same[order][1:] != own.same[order][:-1]) | (own.digit[order][1:] != own.digit[order][:-1])
        self.members, self.group = order, np.cumsum(new) - 1
        self.heads = order[new]
        crowded = state[self.heads] > 1
        self.plain, self.spread = np.flatnonzero(~crowded), np.flatnonzero(crowded)


def _slices(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket in an ordered array and where it stands."""
    edges = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1).tolist(), len(buckets)]
    for start, end in pairwise(edges) if len(buckets) else ():
        yield int(buckets[start]), slice(start, end)


def _rows(rows: list[tuple], schema: str) -> pa.Table:
    names, kinds = zip(*(column.split() for column in schema.split(", ")), strict=True)
    kind_of = {"int": pa.int32(), "binary": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.table([pa.array(c, kind_of[k]) for c, k in zip(columns, kinds, strict=True)], list(names))


def _spread_windows(own: Segments, found: Candidates) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct window hashes of crowded segments, the smallest owner of each, and every window's place in them."""
    heads = found.heads[found.spread]
    places = own.windows(heads)
    hashes = np.empty(len(places), np.uint64)
    for start in range(0, len(places), _CHUNK // WINDOW):
        rows = own.data[places[start : start + _CHUNK // WINDOW, None] + np.arange(WINDOW)]
        powers = np.array([pow(_BASE, WINDOW - 1 - i, 1 << 64) for i in range(WINDOW)], np.uint64)
        hashes[start : start + len(rows)] = ((rows.astype(np.uint64) + np.uint64(1)) * powers).sum(axis=1)
    distinct, place = np.unique(_mixed(hashes), return_inverse=True)
    owners = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(owners, place, np.repeat(own.owner[heads], own.count[heads]))
    return distinct, owners, place


def _marks(answers: pa.Table, kind: int, size: int) -> np.ndarray:
    """The answers of one kind joined in bucket order; nothing is marked where there are none."""
    rows = sorted((r["bucket"], r["data"]) for r in answers.to_pylist() if r["kind"] == kind)
    return np.frombuffer(b"".join(data for _, data in rows), np.uint8) if rows else np.zeros(size, np.uint8)


def _ask_digits(part: tuple, table: pa.Table, top_bits: int) -> pa.Table:
    digits, counts = Segments(table, top_bits).digits()
    counts = np.minimum(counts, 65535).astype(np.uint16)
    rows = [
        (bucket, part[0].as_py(), _DIGITS, digits[s].astype(np.uint32).tobytes(), counts[s].tobytes(), b"")
        for bucket, s in _slices(digits >> np.uint64(32))
    ]
    return _rows(rows, _QUESTION)


def _ask_windows(part: tuple, table: pa.Table, answers: pa.Table, top_bits: int) -> pa.Table:
    own = Segments(table, top_bits)
    found = Candidates(own, _marks(answers, _DIGITS, len(own.digits()[0])))
    part_id, rows = part[0].as_py(), []
    heads = found.heads[found.plain]
    for bucket, s in _slices(own.digit[heads] >> np.uint64(32)):
        some = heads[s]
        text = b"".join(
            own.data[b:e].tobytes()
            for b, e in zip(own.begin[some].tolist(), (own.begin + own.count + WINDOW - 1)[some].tolist(), strict=True)
        )
        rows.append((bucket, part_id, _SEGMENTS, text, own.count[some].astype(np.uint8).tobytes(), own.owner[some].tobytes()))
    hashes, owners, _ = _spread_windows(own, found)
    for bucket, s in _slices(hashes >> np.uint64(64 - top_bits) if top_bits else np.zeros(len(hashes), np.int64)):
        rows.append((bucket, part_id, _WINDOWS, hashes[s].tobytes(), b"", owners[s].tobytes()))
    return _rows(rows, _QUESTION)


def _answer_digits(table: pa.Table) -> pa.Table:
    """Per digit asked about: 0 met once, 1 repeated, 2 in very many segments."""
    rows = sorted(table.to_pylist(), key=lambda r: r["part"])
    digits = [np.frombuffer(r["data"], np.uint32) for r in rows]
    counts = np.concatenate([np.frombuffer(r["sizes"], np.uint16) for r in rows]).astype(np.int64)
    _, place = np.unique(np.concatenate(digits), return_inverse=True)
    total = np.bincount(place, counts)[place]
    marks = np.split((total > 1).astype(np.uint8) + (total > CROWDED), np.cumsum([len(d) for d in digits])[:-1])
    return _rows([(r["part"], r["bucket"], _DIGITS, m.tobytes()) for r, m in zip(rows, marks, strict=True)], _ANSWER)


def _answer_windows(table: pa.Table) -> pa.Table:
    """Per window asked about: whether a document with a smaller key holds it too."""
    rows, hashes, owners = table.to_pylist(), [], []
    for row in rows:
        owner = np.frombuffer(row["owners"], np.int64)
        if row["kind"] == _WINDOWS:
            hashes.append(np.frombuffer(row["data"], np.uint64))
            owners.append(owner)
            continue
        data, count = np.frombuffer(row["data"], np.uint8), np.frombuffer(row["sizes"], np.uint8).astype(np.int64)
        whole = np.concatenate([
            _hashes(data[start : start + _CHUNK + WINDOW - 1], WINDOW)[WINDOW]
            for start in range(0, len(data) - WINDOW + 1, _CHUNK)
        ])
        sizes = count + WINDOW - 1
        places = np.arange(count.sum()) + np.repeat((np.cumsum(sizes) - sizes) - (np.cumsum(count) - count), count)
        hashes.append(_mixed(whole[places]))
        owners.append(np.repeat(owner, count))
    every, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(every)
    starts = np.flatnonzero(np.append(True, every[order][1:] != every[order][:-1]))
    lowest = np.repeat(np.minimum.reduceat(owner[order], starts), np.diff(np.append(starts, len(order))))
    marks = np.empty(len(order), np.uint8)
    marks[order] = owner[order] > lowest
    marks = np.split(marks, np.cumsum([len(h) for h in hashes])[:-1])
    return _rows([(r["part"], r["bucket"], r["kind"], m.tobytes()) for r, m in zip(rows, marks, strict=True)], _ANSWER)


def _cut(table: pa.Table, answers: pa.Table, top_bits: int) -> pa.Table:
    """Every document's removed spans and the bytes that are left."""
    own = Segments(table, top_bits)
    found = Candidates(own, _marks(answers, _DIGITS, len(own.digits()[0])))
    steps = np.zeros(len(own.data) + 1, np.int32)

    def cover(places: np.ndarray) -> None:
        np.add.at(steps, places, 1)
        np.add.at(steps, places + WINDOW, -1)

    heads = found.heads[found.group]
    later = own.owner[found.members] > own.owner[heads]
    whole = found.members[later]
    np.add.at(steps, own.begin[whole], 1)
    np.add.at(steps, own.begin[whole] + own.count[whole] + WINDOW - 1, -1)

    plain = _marks(answers, _SEGMENTS, int(own.count[found.heads[found.plain]].sum()))
    _, _, place = _spread_windows(own, found)
    spread = _marks(answers, _WINDOWS, place.max(initial=-1) + 1)[place]
    marks = np.zeros(own.count[found.heads].sum(), bool)
    ends = np.cumsum(own.count[found.heads])
    crowded = np.zeros(len(found.heads), bool)
    crowded[found.spread] = True
    of_crowded = np.repeat(crowded, own.count[found.heads])
    marks[~of_crowded], marks[of_crowded] = plain, spread
    early = np.flatnonzero(~later)
    members, group = found.members[early], found.group[early]
    count = own.count[members]
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    cover(own.windows(members)[marks[np.repeat(ends[group] - count, count) + within]])

    gone = np.cumsum(steps[:-1]) > 0
    spans, kept = [], []
    for begin, end in zip(own.bounds[:-1].tolist(), own.bounds[1:].tolist(), strict=True):
        edges = np.flatnonzero(np.diff(gone[begin:end].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        spans.append([{"begin": b, "end": e} for b, e in edges.tolist()])
        kept.append(own.data[begin:end][~gone[begin:end]].tobytes())
    span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
    return pa.table([pa.array(own.keys), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())],
                    ["_key", "spans", "kept"])


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """(key, spans, kept): the byte spans removed from every document and the bytes that are left.

    A byte is removed when it lies in a string of ``WINDOW`` bytes that also
    starts in a document with a smaller key; so the first document that holds
    a passage keeps it.  Strings are judged on the input and never cross
    documents.  Null and empty texts give no spans and no bytes.  Keys may be of
    any type that has an order, repeat or be null: every row is a document, null
    counts as the largest key, and rows with equal keys have a fixed order of
    their own.  Other columns are ignored.
    """
    named = docs.select(F.col(key).alias("_id"), F.coalesce(text, F.lit("")).cast("binary").alias("_text"))
    rows = with_row_keys(named, "_id", numbers=True).select("_id", F.col(ROW).cast("long").alias("_key"), "_text")
    total = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    parts = total // group_bytes + 1
    top_bits = min(31, (parts - 1).bit_length())
    grouped = rows.withColumn("part", F.pmod(F.xxhash64("_key"), F.lit(parts)).cast("int")).repartition(parts, "part")
    texts = grouped.groupBy("part")

    def own_rows(table: pa.Table) -> pa.Table:
        return table.select(["_key", "_text"])

    digits = texts.applyInArrow(lambda k, t: _ask_digits(k, own_rows(t), top_bits), _QUESTION)
    repeated = digits.groupBy("bucket").applyInArrow(_answer_digits, _ANSWER)
    windows = texts.cogroup(repeated.groupBy("part")).applyInArrow(
        lambda k, t, a: _ask_windows(k, own_rows(t), a, top_bits), _QUESTION
    )
    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        done = _cut(own_rows(table), answers, top_bits)
        ids = table["_id"].take(pc.index_in(done["_key"], table["_key"]))
        return done.set_column(0, "_id", ids)

    marked = repeated.unionAll(windows.groupBy("bucket").applyInArrow(_answer_windows, _ANSWER))
    out = texts.cogroup(marked.groupBy("part")).applyInArrow(
        lambda k, t, a: cut(t, a),
        f"_id {rows.schema['_id'].dataType.simpleString()}, spans array<struct<begin:int,end:int>>, kept binary",
    )
    return out.withColumnRenamed("_id", key)
