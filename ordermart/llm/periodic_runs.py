"""Runs of a repeated phrase: stretches of words that go on with one period, such as a line pasted over and over.

A run is a stretch whose words equal those one period before, and that no
neighbouring word prolongs.  Runs are found word by word.  The states of a
text's suffix automaton form a tree in which the path from the root to a prefix
holds all of the prefix's endings.  Each state knows where it last occurred.
Appending a word gives every state on the new prefix's path a new last
occurrence; a link-cut tree's ``access`` does so in a few segments of equal
former occurrence instead of state by state.  A segment that ended ``d`` words
ago and reaches ``n`` words deep says that the last ``n`` words equal those
``d`` before: with ``n >= d`` that is a square, and ``n + d`` words have period ``d``.

In most texts no word repeats soon enough, often enough, to belong to a run.
That is decided first, from each word's distance to its last occurrence, and
only stretches that may hold a run go through the automaton.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4


def suffix_automaton(word: list[int]) -> tuple[list[int], list[int], list[int]]:
    """(suffix link of each state, its longest string's length, the state of each prefix) of a sequence."""
    follow: list[dict[int, int]] = [{}]
    link, length, prefixes = [-1], [0], []
    last = 0
    for at, w in enumerate(word, 1):
        new = len(link)
        follow.append({})
        link.append(0)
        length.append(at)
        state = last
        while state >= 0 and w not in follow[state]:
            follow[state][w] = new
            state = link[state]
        if state >= 0:
            target = follow[state][w]
            if length[state] + 1 == length[target]:
                link[new] = target
            else:
                split = len(link)
                follow.append(dict(follow[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and follow[state].get(w) == target:
                    follow[state][w] = split
                    state = link[state]
                link[target] = link[new] = split
        last = new
        prefixes.append(new)
    return link, length, prefixes


class LastOccurrences:
    """The last occurrence of every node of a tree, where each visit recolours a path to the root.

    Each stretch of a path with one last occurrence is a splay tree ordered by
    depth; its top node holds the occurrence.
    """

    def __init__(self, parent: list[int]):
        self.up = list(parent)
        self.above = [-1] * len(parent)
        self.below = [-1] * len(parent)
        self.seen = [-1] * len(parent)

    def _lift(self, x: int) -> None:
        """Make ``x`` the top of its splay tree."""
        up, above, below, seen = self.up, self.above, self.below, self.seen

        def rotate(x: int) -> None:
            p = up[x]
            g = up[p]
            if above[p] == x:
                inner = above[p] = below[x]
                below[x] = p
            else:
                inner = below[p] = above[x]
                above[x] = p
            if inner >= 0:
                up[inner] = p
            if g >= 0:
                if above[g] == p:
                    above[g] = x
                elif below[g] == p:
                    below[g] = x
            up[p], up[x] = x, g
            seen[x] = seen[p]

        while (p := up[x]) >= 0 and (above[p] == x or below[p] == x):
            g = up[p]
            if g >= 0 and (above[g] == p or below[g] == p):
                rotate(p if (above[g] == p) == (above[p] == x) else x)
            rotate(x)

    def access(self, node: int, now: int) -> list[tuple[int, int]]:
        """Set the last occurrence of the path from the root to ``node``; returns (deepest node, occurrence) of what it replaces."""
        replaced, deeper = [], -1
        while node >= 0:
            self._lift(node)
            if self.seen[node] >= 0:
                replaced.append((node, self.seen[node]))
            if self.below[node] >= 0:
                self.seen[self.below[node]] = self.seen[node]
            self.below[node] = deeper
            deeper, node = node, self.up[node]
        self.seen[deeper] = now
        return replaced


def runs_of(word: list[int], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_words`` words and ``min_repeats`` (2 or more) periods."""
    link, length, prefixes = suffix_automaton(word)
    occurrences = LastOccurrences(link)
    ends: dict[tuple[int, int], int] = {}
    for now, state in enumerate(prefixes):
        for node, before in occurrences.access(state, now):
            period = now - before
            if length[node] + period >= max(min_words, min_repeats * period):
                ends[now + 1 - length[node] - period, period] = now + 1
    return [(start, end - start, period) for (start, period), end in sorted(ends.items())]


def stretches(word: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int]]:
    """(begin, end) of the parts of a sequence that may hold a run; every run lies in one of them.

    From the second period on, each word of a run of period p has occurred at
    most p words before.  Periods are tried by powers of two.
    """
    n = len(word)
    if n < min_words:
        return []
    order = np.argsort(word.astype(np.uint16) if word.max() < 1 << 16 else word, kind="stable")  # 16 bits sort fastest
    same = np.flatnonzero(word[order[1:]] == word[order[:-1]])
    distance = np.full(n, n)
    distance[order[same + 1]] = order[same + 1] - order[same]
    found = np.zeros(n + 1, np.int32)
    longest = 1
    while min_repeats * (longest // 2 + 1) <= n:
        least = max((min_repeats - 1) * (longest // 2 + 1), min_words - longest)
        near = distance <= longest
        if np.count_nonzero(near) >= least:
            edges = np.flatnonzero(np.diff(near, prepend=False, append=False)).reshape(-1, 2)
            for begin, end in edges[edges[:, 1] - edges[:, 0] >= least]:
                found[max(0, begin - longest)] += 1
                found[end] -= 1
        longest *= 2
    if not found.any():
        return []
    inside = np.cumsum(found) > 0
    return np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).tolist()


def find_runs(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """(key, columns in ``carry``, n_words, runs, collapsed) of every document.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` are
    (start, length, period) by start, then period, with the smallest period of
    each.  ``collapsed`` is the text with one period left of every run, its
    words joined by single spaces.  Null and empty texts have no words;
    repeated rows and keys are treated alike; other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, texts = [], [], []
            for data in batch.column(0):
                words = (data.as_py() or b"").split()
                ids = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
                found = [
                    (begin + start, length, period)
                    for begin, end in stretches(ids, min_words, min_repeats)
                    for start, length, period in runs_of(ids[begin:end].tolist(), min_words, min_repeats)
                ]
                if found:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period : start + length] = False
                    texts.append(b" ".join([words[i] for i in np.flatnonzero(kept)]))
                else:
                    texts.append(b" ".join(words))
                counts.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(counts, pa.int64()),
                 pa.array(runs, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                [*names, "n_words", "runs", "collapsed"],
            )

    names = [key, *carry]
    rows = docs.select(F.col(text).cast("binary").alias("_text"), *names)
    kinds = "".join(f"`{name}` {rows.schema[name].dataType.simpleString()}, " for name in names)
    return rows.mapInArrow(
        search, kinds + "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
