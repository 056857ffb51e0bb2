"""Token counts that stay right while documents are edited, without encoding them again.

Each document keeps a segment tree.  Its leaves are stretches of consecutive
pre-tokens (matches of the tokenizer's split pattern), with their characters
and tokens; inner nodes hold the sums.  A pre-token is encoded by itself, and
where it ends depends only on the text shortly after it, so an edit changes
the pre-tokens near it and no others.  Applying an edit finds its leaf by the
tree's character sums, cuts and encodes that leaf again with enough of its
neighbours for the cuts to meet the old ones, and updates the sums above.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.byte_bpe import ByteTokenizer, tokenizer

LEAF_PIECES = 64
TREE = "leaf_chars array<int>, leaf_tokens array<int>"
# A piece's end may depend on up to this many characters after it.
_CONTEXT = 2


class TokenTree:
    """A text in leaves, with sums of characters and tokens over them."""

    def __init__(self, own: ByteTokenizer, text: str, chars: Sequence[int], tokens: Sequence[int]):
        self.own = own
        ends = np.cumsum(np.asarray(chars, np.int64)).tolist()
        self.texts = [text[end - size : end] for end, size in zip(ends, chars, strict=True)] or [""]
        self.size = 1 << (len(self.texts) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        if len(chars):
            self.sums[self.size : self.size + len(chars)] = np.column_stack([chars, tokens])
        level = self.size
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2
        self.encoded_chars = 0

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and where the leaf begins."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            left = int(self.sums[node, 0])
            if before + left <= position and self.sums[node + 1, 0]:
                node, before = node + 1, before + left
        return node - self.size, before

    def _store(self, leaf: int, text: str, tokens: int) -> None:
        self.texts[leaf] = text
        node = leaf + self.size
        change = np.array([len(text), tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def replace(self, begin: int, end: int, replacement: str) -> None:
        """Put ``replacement`` in place of the characters from ``begin`` to ``end``."""
        total = int(self.sums[1, 0])
        begin = min(max(begin, 0), total)
        end = min(max(end, begin), total)
        first, start = self._leaf_at(begin)
        while first and begin - start < _CONTEXT:
            first -= 1
            start -= len(self.texts[first])
        last, text = first, self.texts[first]
        while start + len(text) < end:
            last += 1
            text += self.texts[last]
        text = text[: begin - start] + replacement + text[end - start :]
        while True:
            after, following = last + 1, ""
            while after < len(self.texts) and len(following) <= _CONTEXT:
                following += self.texts[after]
                after += 1
            pieces, length = [], 0
            for piece in self.own.pieces(text + following):
                if length >= len(text):
                    break
                pieces.append(piece)
                length += len(piece)
            if length == len(text):
                break
            last += 1
            text += self.texts[last]
        self.encoded_chars += len(text)
        self.own.learn(set(pieces))
        self._store(first, text, int(self.own.counts(pieces).sum()))
        for leaf in range(first + 1, last + 1):
            if self.texts[leaf]:
                self._store(leaf, "", 0)

    def leaves(self) -> tuple[str, list[int], list[int]]:
        """The text, and characters and tokens of its leaves that are not empty."""
        own = self.sums[self.size : self.size + len(self.texts)]
        own = own[own[:, 0] > 0]
        return "".join(self.texts), own[:, 0].tolist(), own[:, 1].tolist()


def leaves_of(own: ByteTokenizer, texts: list[str]) -> list[tuple[list[int], list[int]]]:
    """For each text, characters and tokens of every ``LEAF_PIECES`` pre-tokens."""
    leaves: list[tuple[list[int], list[int]]] = [([], []) for _ in texts]
    for numbers, cut in own.cut(texts):
        for number, pieces in zip(numbers, cut, strict=True):
            if pieces:
                starts = np.arange(0, len(pieces), LEAF_PIECES)
                chars = np.fromiter(map(len, pieces), np.int64, len(pieces))
                leaves[number][0].extend(np.add.reduceat(chars, starts).tolist())
                leaves[number][1].extend(np.add.reduceat(own.counts(pieces), starts).tolist())
    return leaves


def _schema_of(frame: DataFrame, names: Sequence[str]) -> str:
    return ", ".join(f"`{name}` {frame.schema[name].dataType.simpleString()}" for name in names)


def build_trees(
    docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """(key, columns in ``carry``, text, leaf_chars, leaf_tokens): every document with the leaves of its tree.

    Null counts as an empty text, which has no leaves.
    """
    names = [key, *carry]
    ints = pa.list_(pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(rank_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                chars, tokens = zip(*leaves_of(own, part.column(0).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], part.column(0), pa.array(chars, ints), pa.array(tokens, ints)],
                    [*names, "text", "leaf_chars", "leaf_tokens"],
                )

    rows = docs.select(F.coalesce(text, F.lit("")).alias("_text"), *names)
    return rows.mapInArrow(run, f"{_schema_of(rows, names)}, text string, {TREE}")


def apply_edits(
    trees: DataFrame, rank_file: str, edits: str | Callable[[str], list[dict]] = "edits", key: str = "doc_id"
) -> DataFrame:
    """Apply each document's edits and bring its tree up to date.

    ``edits`` is a column, or a function of the text, that holds arrays of
    (begin, end, replacement) with character positions in the text as it stands
    in ``trees``; null means none.  They are applied
    from the last to the first; where two overlap, the earlier one ends at the
    later one's begin.  Returns (key, text, leaf_chars, leaf_tokens,
    n_tokens_before, n_tokens, encoded_chars), the last being how many
    characters had to be encoded again.  The result can be edited further.
    """

    names = [key, "text", "leaf_chars", "leaf_tokens", "n_tokens_before", "n_tokens", "encoded_chars"]

    kind_of_edits = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("replacement", pa.string())]))

    def edited(own: ByteTokenizer, name: object, text: str, chars: list, tokens: list, changes: list) -> tuple:
        tree, limit = TokenTree(own, text, chars, tokens), len(text)
        for change in sorted(changes, key=lambda c: (c["begin"], c["end"]), reverse=True):
            tree.replace(change["begin"], min(change["end"], limit), change["replacement"] or "")
            limit = change["begin"]
        return name, *tree.leaves(), sum(tokens), tree.n_tokens, tree.encoded_chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(rank_file)
        for batch in batches:
            if callable(edits):
                batch = batch.append_column("edits", pa.array([edits(t.as_py()) for t in batch.column(1)], kind_of_edits))
            changed = pc.greater(pc.fill_null(pc.list_value_length(batch.column(4)), 0), 0)
            same = batch.filter(pc.invert(changed))
            sums = np.cumsum(np.append(0, same.column(3).flatten().to_numpy()))
            ends = np.cumsum(np.append(0, pc.list_value_length(same.column(3)).to_numpy()))
            total = pa.array(np.diff(sums[ends]), pa.int64())
            unread = pa.array(np.zeros(same.num_rows, np.int64))
            yield pa.RecordBatch.from_arrays([*same.columns[:4], total, total, unread], names)
            rows = [edited(own, *row) for row in zip(*(c.to_pylist() for c in batch.filter(changed).columns), strict=True)]
            kinds = [batch.column(0).type, pa.string(), *[pa.list_(pa.int32())] * 2, *[pa.int64()] * 3]
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    rows = trees.select(key, "text", "leaf_chars", "leaf_tokens", *([] if callable(edits) else [edits]))
    schema = f"{_schema_of(rows, [key])}, text string, {TREE}, n_tokens_before long, n_tokens long, encoded_chars long"
    return rows.mapInArrow(run, schema)


def pattern_edits(replacements: dict[str, str], hint: str = "") -> Callable[[str], list[dict]]:
    """A function that gives an edit for every match of the patterns in a text, trying them in the order given.

    ``hint`` is a cheap pattern that occurs in every text with a match; texts without it are not searched.
    """
    new = {f"p{i}": text for i, text in enumerate(replacements.values())}
    find = regex.compile("|".join(f"(?P<p{i}>{pattern})" for i, pattern in enumerate(replacements))).finditer
    hinted = regex.compile(hint).search

    def edits(text: str) -> list[dict]:
        found = find(text) if hinted(text) else ()
        return [{"begin": m.start(), "end": m.end(), "replacement": new[m.lastgroup]} for m in found]

    return edits
