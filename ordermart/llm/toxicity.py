"""Toxicity scores from a subsequence string kernel.

Two words are similar when they share subsequences of three letters; a
subsequence counts less for every letter it skips.  An insult with letters
inserted or left out, or with another ending, therefore stays close to the
insult, and so does one that is spelled with a gap after each letter.

A support vector machine over this kernel separates the words that mark toxic
sentences from ordinary ones.  Its kernel map is approximated from landmark
words (Nystroem), which makes the trained machine one table of subsequence
weights, so that scoring a word costs a few lookups.  A text's score follows
from its two most toxic words, calibrated on labelled texts.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_TEXTS = 2000
SAMPLE_CHARS = 20_000
LANDMARKS = 256
DECAY = 0.6
REACH = 5
MIN_CONTEXTS = 3
MIN_RATE = 10
REMEMBERED = 500_000
_LETTERS = 64
_CLASS = np.array([b - 96 if 97 <= b <= 122 else 0 if b < 128 else 32 + b % 32 for b in range(256)], np.int64)
_SPACES = bytes(32 if chr(b) in string.punctuation else b for b in range(256))
_SPELLED_OUT = re.compile(rb"(?<!\S)(?:[a-z]\s){3,}[a-z](?!\S)")


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation; four and more single letters in a row are one word."""
    data = (text or "").lower().encode().translate(_SPACES)
    return _SPELLED_OUT.sub(lambda m: b"".join(m[0].split()), data).split()


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, subsequence, weight) of every word's three-letter subsequences within ``REACH`` letters.

    Each word's weights have length 1, so their products are the normalised kernel.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = _CLASS[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    keys, weights = [], []
    for last in range(2, REACH):
        for middle in range(1, last):
            first = np.flatnonzero(owner[last:] == owner[: max(0, len(owner) - last)])
            code = (letters[first] * _LETTERS + letters[first + middle]) * _LETTERS + letters[first + last]
            keys.append(owner[first] * _LETTERS**3 + code)
            weights.append(np.full(len(first), DECAY ** (last - 2)))
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    weight = np.bincount(place, np.concatenate(weights), len(distinct))
    owner, code = np.divmod(distinct, _LETTERS**3)
    length = np.sqrt(np.bincount(owner, weight**2, len(words)))
    return owner, code, weight / length[owner]


def _kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """The normalised kernel between words and landmarks."""
    owner, code, weight = subsequences(landmarks)
    table = np.zeros((len(landmarks), _LETTERS**3), np.float32)
    table[owner, code] = weight
    out = np.zeros((len(words), len(landmarks)))
    for start in range(0, len(words), 500):
        own, code, weight = subsequences(words[start : start + 500])
        edges = np.searchsorted(own, np.arange(min(500, len(words) - start) + 1))
        for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            out[start + i] = table[:, code[low:high]] @ weight[low:high]
    return out


def _support_vectors(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last feature is the bias."""
    found = np.zeros(features.shape[1])
    penalty = np.eye(len(found)) * ridge
    penalty[-1, -1] = 1e-6
    for _ in range(50):
        inside = labels * (features @ found) < 1
        own = features[inside] * weights[inside, None]
        following = np.linalg.solve(penalty + own.T @ features[inside], own.T @ labels[inside])
        if np.allclose(following, found, atol=1e-6):
            break
        found = following
    return found


@dataclass
class ToxicityModel:
    """Weight of every subsequence, the bias, and the calibration of a text's two highest word scores."""

    table: np.ndarray
    bias: float
    calibration: np.ndarray

    def __post_init__(self) -> None:
        self.known: dict[bytes, float] = {}

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """How toxic each word is; above zero for words like those that mark toxic sentences."""
        owner, code, weight = subsequences(words)
        return np.bincount(owner, weight * self.table[code], len(words)) + self.bias

    def highest(self, texts: list[str | None]) -> np.ndarray:
        """The two highest scores of different words in each text; the bias stands in for missing ones."""
        words = [set(words_of(text)) for text in texts]
        every = set().union(*words)
        new = every.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, every
        ordered = list(new)
        for start in range(0, len(ordered), 20_000):
            some = ordered[start : start + 20_000]
            self.known.update(zip(some, self.word_scores(some).tolist(), strict=True))
        top = np.full((len(texts), 2), self.bias)
        for i, own in enumerate(words):
            scores = np.fromiter(map(self.known.__getitem__, own), np.float64, len(own))
            best = np.sort(np.partition(scores, -2)[-2:] if len(scores) > 2 else scores)[::-1]
            top[i, : len(best)] = np.maximum(best, self.bias)
        return top

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Toxicity of each text, from 0 to 1."""
        inner = np.clip(self.highest(texts), -2, 2) @ self.calibration[:2] + self.calibration[2]
        return 1 / (1 + np.exp(-np.clip(inner, -30, 30)))


def _marking_words(texts: list[str], toxic: list[bool]) -> tuple[list[bytes], list[bytes]]:
    """(words that mark toxic texts, other words of clean texts), the most telling and the most frequent first.

    A word marks toxic texts when it is at least ``MIN_RATE`` times as frequent
    there as in clean ones and chance does not explain it (a likelihood ratio
    beyond the number of words), so single clean texts that quote an insult or
    have a wrong label do not hide it.  Texts with a word found are then set
    aside and the others searched again, where rarer insults stand out.  In
    toxic texts only different words before a word count, so that copies of a
    text do not count twice, and two for each text at most, so that a long text
    does not decide alone.
    """
    numbers: dict[bytes, int] = {}
    rows = [np.array([numbers.setdefault(w, len(numbers)) for w in words_of(text)], np.int64) for text in texts]
    words, size = list(numbers), len(numbers)
    left = [row for row, marked in zip(rows, toxic, strict=True) if marked and len(row)]
    clean = np.zeros(size)
    for row, marked in zip(rows, toxic, strict=True):
        if not marked:
            np.add.at(clean, row, 1)
    long = np.fromiter((len(w) > 2 for w in words), bool, size)
    marking: list[int] = []
    while left and clean.any():
        after = np.concatenate(left)
        before = np.concatenate([np.append(-1, row[:-1]) for row in left]) + 1
        contexts = np.bincount(np.unique(after * (size + 1) + before) // (size + 1), minlength=size)
        spread = np.bincount(np.concatenate([np.unique(row) for row in left]), minlength=size)
        contexts = np.minimum(contexts, 2 * spread)
        base = len(after) / (len(after) + clean.sum())
        share = contexts / np.maximum(1, contexts + clean)
        telling = contexts * np.log(np.maximum(share, 1e-12) / base) + clean * np.log(np.maximum(1 - share, 1e-12) / (1 - base))
        found = long & (spread > 1) & (contexts >= MIN_CONTEXTS) & (telling > np.log(size))
        found &= contexts * clean.sum() >= MIN_RATE * clean * len(after)
        if not found.any():
            break
        marking += sorted(np.flatnonzero(found).tolist(), key=lambda i: (-telling[i], words[i]))
        left = [row for row in left if not found[row].any()]
    ordinary = set(np.flatnonzero(clean).tolist()).difference(marking)
    return [words[i] for i in marking], [words[i] for i in sorted(ordinary, key=lambda i: (-clean[i], words[i]))]


def fit(texts: list[str], toxic: list[bool], landmarks: int = LANDMARKS) -> ToxicityModel:
    """Train on texts with their labels.

    Labels mark whole texts, of which one or two words are toxic.  The machine
    therefore learns from the words that set toxic texts apart and from ordinary
    ones, and its scores are calibrated on the labelled texts.
    """
    marking, common = _marking_words(texts, toxic)
    if not marking or not common:
        return ToxicityModel(np.zeros(_LETTERS**3), 0.0, np.array([0.0, 0.0, -5.0]))
    common = common[:3000] + common[3000 :: max(1, len(common) // 9000)]
    chosen = marking[: landmarks // 2] + common[:: max(1, 2 * len(common) // landmarks)]
    between = _kernel(chosen, chosen)
    values, vectors = np.linalg.eigh(between)
    kept = values > 1e-6 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])
    words = marking + common
    labels = np.where(np.arange(len(words)) < len(marking), 1.0, -1.0)
    balance = np.where(labels > 0, len(common) / len(marking), 1.0)
    features = np.column_stack([_kernel(words, chosen) @ root, np.ones(len(words))])
    weights = _support_vectors(features, labels, balance)
    table = np.zeros(_LETTERS**3)
    owner, code, weight = subsequences(chosen)
    np.add.at(table, code, weight * (root @ weights[:-1])[owner])
    model = ToxicityModel(table, float(weights[-1]), np.zeros(3))
    top = np.column_stack([np.clip(model.highest(texts), -2, 2), np.ones(len(texts))])
    model.calibration = _logistic(top, np.array(toxic, float))
    return model


def _logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton steps."""
    found = np.zeros(features.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ found, -30, 30)))
        slope = features.T @ (labels - chance) - ridge * found
        found = found + np.linalg.solve((features.T * (chance * (1 - chance))) @ features + ridge * np.eye(len(found)), slope)
    return found


def learn(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    sample_texts: int = SAMPLE_TEXTS,
) -> ToxicityModel:
    """Train on a bounded sample: ``sample_texts`` toxic texts and twice as many clean ones, by a hash of their key.

    Texts longer than ``SAMPLE_CHARS`` and rows without a label are not used for training.
    """
    usable = docs.where(F.length(text).between(1, SAMPLE_CHARS)).select(key, F.col(text).alias("_text"))
    marked = labels.where(F.col(label).isNotNull()).select(key, (F.col(label) == 1).alias("_toxic"))
    rows: list = []
    for wanted, most in ((True, sample_texts), (False, 2 * sample_texts)):
        chosen = marked.where(F.col("_toxic") == wanted).orderBy(F.xxhash64(key), key).limit(most)
        rows += usable.join(F.broadcast(chosen), key).select("_text", "_toxic").collect()
    return fit([r[0] for r in rows], [r[1] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every document, from 0 to 1.

    Null and empty texts get the score of a text without toxic words.  Repeated
    rows are scored alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                scores = shared.value.score(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], [key, "score"])

    rows = docs.select(key, text)
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, score double")
