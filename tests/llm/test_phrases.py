"""Phrase mining, against counting every phrase of small made-up texts in plain Python."""

import random
import re
from collections import Counter

import pytest

from ordermart.llm import phrases


def expected(docs, least, top):
    counts, words_in = {}, Counter()
    for text, lang in docs:
        times = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_in[lang or "und"] += len(words)
            times.update(tuple(words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    rows = []
    for lang, times in counts.items():
        found = []
        for phrase, a in times.items():
            if len(phrase) > 1 and a >= least:
                inside = [f for p, f in times.items() if len(p) > len(phrase) and f >= least
                          and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))]
                if 100 * max(inside, default=0) < 80 * a:
                    score, _, l, r = min((2000000 * a // (times[phrase[:k]] + times[phrase[k:]]), k, times[phrase[:k]], times[phrase[k:]])
                                         for k in range(1, len(phrase)))
                    found.append((-score, -a, " ".join(phrase).encode(), l, r))
        rows += [(lang, rank, p.decode(), -a, l, r, words_in[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize(("sample", "top", "block"), [(0.3, 1000, 1 << 20), (0.02, 15, 50)])
def test_collocations(spark, monkeypatch, sample, top, block):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    draw = random.Random(3)
    words = ["the", "The", "a", "of", "né", "Éa", "x-y", " ", "new", "york", "city", "state", "#", "b c"]
    docs = [(None, "en"), ("", None), (" . ", "und"), ("...", "x")]
    for _ in range(150):
        text = "".join(draw.choice(["new york city ", "state of the ", *[w + " " for w in words], draw.choice(words) + draw.choice("\t.,;:!?\n\r\f\v")])
                       for _ in range(draw.randint(0, 60)))
        docs.append((text, draw.choice(["en", "en", "fr", None])))
    table = spark.createDataFrame([(t, l, "x", 1, 2) for t, l in docs], "text string, lang string, phrase string, times int, code int")
    found = phrases.collocations(table, min_count=5, top=top, sample=sample).collect()
    assert sorted(map(tuple, found)) == expected(docs, 5, top)


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
