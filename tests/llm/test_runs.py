"""Runs of repeated phrases, against a search of all stretches of small made-up texts."""

import random

import numpy as np
import pytest

from ordermart.llm import periodic_runs


def brute_runs(word, min_words=6, min_repeats=4):
    """Every stretch that no neighbour prolongs, by trying all periods, smallest first."""
    runs, n = {}, len(word)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and word[end] == word[end - period]:
                end += 1
            if end - start >= max(min_words, min_repeats * period):
                runs.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in runs.items())


def made_up(draw):
    word = []
    while len(word) < draw.randint(1, 120):
        phrase = [draw.randint(0, draw.choice([1, 2, 30])) for _ in range(draw.randint(1, 9))]
        word += (phrase * draw.randint(1, 7))[: draw.randint(1, 60)]
    return word


@pytest.mark.parametrize("seed", range(6))
def test_runs(seed):
    draw = random.Random(seed)
    for _ in range(250):
        word = made_up(draw)
        assert periodic_runs.runs_of(word) == brute_runs(word), word
        parts = periodic_runs.stretches(np.array(word))
        assert all(any(b <= s and s + n <= e for b, e in parts) for s, n, _ in brute_runs(word)), word


def test_documents(spark):
    draw = random.Random(9)
    texts = [None, "", " \n", "a", "x " * 5, "x\n" * 6, "é b\tc " * 4 + "é b", "a b " * 2000]
    texts += [draw.choice(["  ", "\n"]).join(f"w{w}" for w in made_up(draw)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, n_words int")
    found = {r["doc_id"]: r for r in periodic_runs.find_runs(docs.unionByName(docs)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = brute_runs(words)
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert (found[i]["n_words"], [tuple(r) for r in found[i]["runs"]]) == (len(words), runs)
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert periodic_runs.find_runs(docs.limit(0)).collect() == []
