"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a rank file: one base64-coded byte string and its rank per
line.  The ``tokenizers`` library works on characters, so each byte stands for
one printable character (:func:`byte_characters`).  A token's place in the
text follows from the bytes before it; where a character is split over several
tokens, each of them starts at that character.  Decoding reverses the table
into bytes, so a split character is whole again once its tokens are joined.

A text is cut by the split pattern and each match is encoded by itself, so a
match that occurs again costs one dictionary lookup.
"""

import base64
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 200_000
PORTION = 1 << 20
# No match of the split pattern runs from a character that is not white space into one that is.
_SAFE_CUT = regex.compile(r"(?<=\S)(?=\s)")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it has one, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a rank file."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteTokenizer:
    """Encodes text into ids and decodes ids into bytes, for one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.characters = byte_characters()
        by_rank = sorted(ranks, key=ranks.__getitem__)
        merges = [
            (self._spell(token[:i]), self._spell(token[i:]))
            for token in by_rank
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.model = Tokenizer(BPE({self._spell(t): r for t, r in ranks.items()}, merges, ignore_merges=True))
        byte_of = {character: byte for byte, character in enumerate(self.characters)}
        self.bytes_of = {
            i: bytes(map(byte_of.__getitem__, token)) for token, i in self.model.get_vocab(False).items()
        }
        self.pieces = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def _spell(self, data: bytes) -> str:
        return "".join(map(self.characters.__getitem__, data))

    def learn(self, pieces: set[str]) -> None:
        """Encode those matches of the split pattern that have not been met before."""
        new = pieces.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, pieces
        ordered = list(new)
        found = self.model.encode_batch_fast([self._spell(p.encode()) for p in ordered], add_special_tokens=False)
        self.known.update((piece, array("i", one.ids).tobytes()) for piece, one in zip(ordered, found, strict=True))

    def cut(self, texts: list[str]) -> Iterator[tuple[list[int], list[list[str]]]]:
        """The texts' matches of the split pattern, in portions of about ``PORTION`` characters.

        A portion has the numbers of the texts and the matches of each; a long
        text is spread over several.  All matches of a portion are encoded.
        """
        numbers, cut, size = [], [], 0
        for number, text in enumerate(texts):
            start = 0
            while start < len(text) or not text:
                found = _SAFE_CUT.search(text, start + PORTION)
                end = found.start() if found else len(text)
                numbers.append(number)
                cut.append(self.pieces(text[start:end]))
                size, start = size + end - start, end
                if size >= PORTION:
                    self.learn(set().union(*cut))
                    yield numbers, cut
                    numbers, cut, size = [], [], 0
                if not text:
                    break
        self.learn(set().union(*cut))
        yield numbers, cut

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        out: list[list[bytes]] = [[] for _ in texts]
        for numbers, cut in self.cut(texts):
            for number, pieces in zip(numbers, cut, strict=True):
                out[number].append(b"".join(map(self.known.__getitem__, pieces)))
        return [np.frombuffer(b"".join(parts), np.int32) for parts in out]

    def counts(self, pieces: list[str]) -> np.ndarray:
        """The number of tokens of each of these matches, which must have been encoded."""
        return np.fromiter(map(len, map(self.known.__getitem__, pieces)), np.int64, len(pieces)) // 4

    def offsets(self, text: str, ids: np.ndarray) -> np.ndarray:
        """For each token, the position of the text's character in which it starts."""
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        lengths = np.fromiter((len(self.bytes_of[i]) for i in ids.tolist()), np.int64, len(ids))
        return character[np.cumsum(lengths) - lengths].astype(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def tokenizer(rank_file: str) -> ByteTokenizer:
    """The tokenizer of a rank file, built once per Python process.

    Spark runs a task on every core, so the library gets no threads of its own:
    each would hold on to memory of its own too.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteTokenizer(read_ranks(rank_file))


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *values])))


def encode(
    docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", with_offsets: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """(key, ids, columns in ``carry``) of every document; ``with_offsets`` adds each token's first character as ``offsets``.

    Null and empty texts have no tokens.  Strings that other vocabularies treat
    as special are ordinary text.  Repeated rows are encoded alike; columns not
    named are ignored.  ``rank_file`` must be readable on every worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(rank_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = own.encode(texts)
                columns = [part.column(0), _lists(ids), *part.columns[2:]]
                if with_offsets:
                    columns.append(_lists([own.offsets(t, i) for t, i in zip(texts, ids, strict=True)]))
                yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    rows, names = docs.select(key, text, *carry), [key, "ids", *carry, "offsets"]
    others = "".join(f", `{name}` {rows.schema[name].dataType.simpleString()}" for name in carry)
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, ids array<int>{others}"
    return rows.mapInArrow(run, schema + ", offsets array<int>" * with_offsets)


def decode(encoded: DataFrame, rank_file: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Each row's other columns and ``decoded``, the bytes that its ids stand for; null ids give no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(rank_file)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            ids_of = lists.flatten().to_numpy()
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            starts = np.append(0, ends[:-1])
            for first in range(0, batch.num_rows, 500):
                spans = zip(starts[first : first + 500].tolist(), ends[first : first + 500].tolist(), strict=True)
                data = pa.array([own.decode(ids_of[start:end]) for start, end in spans], pa.binary())
                yield batch.slice(first, 500).append_column("decoded", data)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, schema + ", decoded binary")
