"""Quality rules: every measure against plain Python, and the estimate against votes drawn from known shares."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart.llm import quality_rules

ODD = [None, "", " \t\n", "one", "one two", "a a a a a a", "#*$ %&|<>", "- x - y", "  b c", "A\nA\n\nA\n \n \n", "x. y! z?\nÉtÉ…"]


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)), "n_lines": len(lines),
        "n_repeat_words": len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}),
        "n_letters": sum(c.isalpha() for c in text), "n_capitals": sum(c.isupper() for c in text),
        "n_ends": sum(w[-1] in ".!?…。" for w in words), "n_marks": sum(not any(c.isalnum() for c in w) for w in words),
    }


@pytest.mark.parametrize("few", [0, 32])
def test_measures(spark, monkeypatch, few):
    monkeypatch.setattr(quality_rules, "FEW_WINDOWS", few)
    draw = random.Random(2)
    texts = ODD + [draw.choice([" ", "\n"]).join(draw.choice(["a", "B", "c.", "|", "dé", "the"][: draw.randint(1, 6)]) for _ in range(draw.randint(3, 90)))
                   for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, _windows string")
    found = {r["doc_id"]: {k: r[k] for k in quality_rules.MEASURES} for r in quality_rules.measure(docs).collect()}
    assert found == {i: measured(t) for i, t in enumerate(texts)}


def test_estimate_finds_the_shares_that_votes_were_drawn_from(spark):
    draw = random.Random(4)
    on_good, on_bad = [0.95, 0.9, 0.97, 0.6], [0.2, 0.4, 0.3, 0.55]
    rows = []
    for _ in range(8000):
        shares = on_good if draw.random() < 0.8 else on_bad
        rows.append([0 if draw.random() < 0.2 else 1 if draw.random() < share else -1 for share in shares])
    found = quality_rules.estimate(spark.createDataFrame(rows, "a int, b int, c int, d int"), list("abcd"))
    assert found.prior == pytest.approx(0.8, abs=0.06)
    assert [found.on_good[n] for n in "abcd"] == pytest.approx(on_good, abs=0.06)
    assert [found.on_bad[n] for n in "abcd"] == pytest.approx(on_bad, abs=0.15)


def test_quality_agrees_with_labels(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in ("documents", "labels"))
    judged = quality_rules.judge_quality(docs).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    pairs = [(r[0], r[1] >= 0.5) for r in judged.where("n_words >= 50").select("label", "quality").collect()]
    assert sum(bool(label) == kept for label, kept in pairs) >= 0.98 * len(pairs)


def test_odd_tables(spark):
    kind = "doc_id long, text string, quality string"
    assert quality_rules.judge_quality(spark.createDataFrame([], kind)).collect() == []
    found = quality_rules.judge_quality(spark.createDataFrame([(1, None, ""), (1, None, ""), (None, "", "")], kind)).collect()
    assert len(found) == 3 and len({r["quality"] for r in found}) == 1
