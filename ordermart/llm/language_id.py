"""Language identification by compression.

Each language has a Zstandard raw-content dictionary made of text in that
language.  A text is cut into short pieces, each piece is compressed with
every dictionary, and the language whose dictionary makes the text smallest
wins.  Short pieces keep the dictionary, rather than the text's own earlier
part, the main source of matches throughout a long text.  When the two best
languages are nearly level the text is rejected: it is in none of the learned
languages, or in several.
"""

import re
import string
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_DOCS = 500
SAMPLE_CHARS = 400
PIECE_BYTES = 1024
LEVEL = 3
MIN_MARGIN = 0.002
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_SPACES = bytes(32 if chr(b) in string.punctuation + string.digits else b for b in range(256))


def plain(text: str) -> bytes:
    """The text's words in lower case: digits, ASCII punctuation and layout say nothing about its language."""
    return b" ".join(text.lower().encode().translate(_SPACES).split())


def learn_dictionaries(
    docs: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS
) -> dict[str, bytes]:
    """One raw-content dictionary per language, from a bounded sample of labelled documents.

    The sample is the ``sample_docs`` different texts of each language with the
    lowest hash, and of each its first ``SAMPLE_CHARS`` characters, so a dictionary stays within a few hundred kilobytes.  Each keeps
    all of its text.  Spaces in front bring the shorter ones to the longest one's length, for the compressor's settings
    and the cost of a match follow from a dictionary's length.  Rows without a language or text are ignored, and so
    are languages whose sample has no word.
    """
    labelled = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    # Copies of a text share one draw, so that only different texts count.
    different = F.approx_count_distinct(F.xxhash64(text)).alias("texts")
    sizes = {row[0]: max(1, row[1]) for row in labelled.groupBy(lang).agg(different).collect()}
    if not sizes:
        return {}
    # A draw is uniform over all longs; far more texts than wanted lie below this bound, and few others.
    below = F.create_map(*[
        F.lit(x) for name, size in sizes.items()
        for x in (name, min(2**63 - 1, -(2**63) + 2**64 * 8 * sample_docs // size))
    ])
    drawn = labelled.select(F.col(lang).alias("lang"), F.xxhash64(text).alias("draw"), F.col(text).alias("text"))
    texts = (
        drawn.where(F.col("draw") <= below[F.col("lang")])
        .groupBy("lang", "draw")
        .agg(F.min(F.left("text", F.lit(SAMPLE_CHARS))).alias("text"))
    )
    by_draw = Window.partitionBy("lang").orderBy("draw")
    picked = texts.withColumn("place", F.row_number().over(by_draw)).where(F.col("place") <= sample_docs)
    parts: dict[str, set[bytes]] = {}
    for row in picked.collect():
        parts.setdefault(row["lang"], set()).add(plain(row["text"]))
    contents = {name: b" ".join(sorted(texts)) for name, texts in sorted(parts.items())}
    longest = max(map(len, contents.values()))
    return {name: content.rjust(longest) for name, content in contents.items() if content}


class Identifier:
    """Compressed sizes of a text under every language's dictionary, and what follows from them."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.names = list(dictionaries)
        self.compressors = []
        for content in dictionaries.values():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)
            )

    def identify(self, text: str | None) -> tuple[str, float, float | None]:
        """(language, score, margin): ``margin`` is the share by which the second-best size is larger.

        The margin is null when no dictionary made the text smaller: a few
        words are too short for compression to tell anything.
        """
        if not self.names or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0, 0.0
        data = plain(text)
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = [sum(len(c.compress(piece)) for piece in pieces) for c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        rest = min((size for i, size in enumerate(sizes) if i != best), default=2 * sizes[best])
        odds = sum(2.0 ** max(-1000, (sizes[best] - size) / 2) for size in sizes)
        return self.names[best], 1 / odds, rest / sizes[best] - 1 if sizes[best] < len(data) or rest > sizes[best] else None


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], key: str = "doc_id", text: str = "text",
    min_margin: float = MIN_MARGIN, carry: Sequence[str] = (),
) -> DataFrame:
    """(key, columns in ``carry``, lang_pred, score, margin, rejected) of every document.

    ``score`` is 0 to 1, near 1 when no other language comes close.  Texts that
    are null or have no letter are ``und`` with score 0, and rejected; so is
    every text when no language was learned.  Texts too short to compress have
    no margin and are not rejected for it.  Repeated rows and keys are
    treated alike; columns not named are ignored.
    """
    learned = dict(dictionaries)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(learned)
        for batch in batches:
            found = [identifier.identify(t.as_py()) for t in batch.column(0)]
            langs, scores, margins = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(margins, pa.float64())],
                [*names, "lang_pred", "score", "margin"],
            )

    names = [key, *carry]
    rows = docs.select(F.col(text).alias("_text"), *names)
    kinds = "".join(f"`{name}` {rows.schema[name].dataType.simpleString()}, " for name in names)
    scored = rows.mapInArrow(predict, kinds + "lang_pred string, score double, margin double")
    return scored.withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | F.coalesce(F.col("margin") < min_margin, F.lit(False)))
