"""Exact and near duplicates and repeated passages, against brute-force versions on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from ordermart.llm import exact_dedup, repeated_spans, simhash
from ordermart.llm.queries import documents_without_repeats, table

SCHEMA = "doc_id long, text string, head string, low string, _n int, part string"


def frame(spark, texts):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(k, t, "x", None, 1, "y") for k, t in texts.items()], SCHEMA)


def made_up_texts(count, seed=1):
    """Random words with copies, near copies, shared lines, and odd rows."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7))) for _ in range(300)]
    line = " ".join(draw.choice(words) for _ in range(20))
    texts = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "One", 5: "ONE two", 6: "=" * 400, 7: "=" * 70}
    for key in range(8, count):
        text = " ".join(draw.choice(words) for _ in range(draw.randint(0, 120)))
        earlier = texts[draw.randrange(key)] or ""
        kind = draw.random()
        if kind < 0.3:
            text = f"{text[:50]}{line}{text[50:]}"
        elif kind < 0.4:
            text = earlier.replace(" ", "\n  ")
        elif kind < 0.55:
            cut = draw.randint(0, len(earlier))
            text = f"{earlier[:cut]} X {earlier[cut:]}"
        texts[key] = text
    return texts


def test_exact_duplicates(spark):
    texts = made_up_texts(300)
    groups = {}
    for key, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    expected = {k: (min(g), len(g), k == min(g)) for g in groups.values() for k in g}
    found = exact_dedup.exact_duplicates(frame(spark, texts)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected
    assert exact_dedup.exact_duplicates(frame(spark, {})).collect() == []


def test_exact_duplicates_of_repeated_rows_and_null_keys(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (None, "c"), (None, "d")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, part string")
    found = sorted(map(tuple, exact_dedup.exact_duplicates(docs, carry=["text"]).collect()), key=repr)
    expected = [(1, "a", 1, 3, True), (1, "a", 1, 3, False), (1, "b", 1, 1, True), (None, "a", 1, 3, False)]
    expected += [(None, "c", None, 2, True), (None, "c", None, 2, False), (None, "d", None, 1, True)]
    assert found == sorted(expected, key=repr)


def test_text_digest(spark):
    row = frame(spark, {1: "a \t\n é"}).select(exact_dedup.text_digest("text")).first()
    assert row[0] == hashlib.sha256("a é".encode()).hexdigest()


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(bits, distance):
    group = {k: k for k in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates(spark):
    texts = made_up_texts(200)
    bits = {k: brute_fingerprint(t) for k, t in texts.items()}
    groups = brute_groups(bits, 2)
    found = simhash.near_duplicates(frame(spark, texts)).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {k: (f"{bits[k]:016x}", groups[k]) for k in texts}
    assert simhash.near_duplicates(frame(spark, {})).collect() == []


@pytest.mark.parametrize("crowded", [0, 5, 1000])
def test_links_are_complete_however_crowded_a_block_is(spark, crowded):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(8)]
    bits = {k: draw.choice(centres) ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(0, 3))) for k in range(150)}
    bits = {k: b & (1 << 64) - 1 for b, k in {b: k for k, b in bits.items()}.items()}
    heads = spark.createDataFrame([(k, b - (1 << 64) if b >> 63 else b) for k, b in bits.items()], "head long, simhash long")
    from ordermart.operators.graph import connected_components

    links = simhash.close_links(heads, 2, crowded)
    found = {r[0]: r[1] for r in connected_components(links, "left", "right").collect()}
    assert {k: found.get(k, k) for k in bits} == brute_groups(bits, 2)


def brute_cut(texts, size=50):
    """Removed spans and kept bytes of every text, by a dictionary of all windows."""
    first, out = {}, {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = np.zeros(len(data), bool)
        windows = [data[i : i + size] for i in range(len(data) - size + 1)]
        for i, window in enumerate(windows):
            if first.setdefault(window, key) < key:
                gone[i : i + size] = True
        edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist()
        out[key] = (edges, bytes(np.frombuffer(data, np.uint8)[~gone]))
    return out


@pytest.mark.parametrize(("group_bytes", "crowded"), [(8 << 20, 4096), (20_000, 4096), (20_000, 3)])
def test_repeated_passages(spark, monkeypatch, group_bytes, crowded):
    monkeypatch.setattr(repeated_spans, "CROWDED", crowded)
    texts = made_up_texts(300, seed=5)
    found = repeated_spans.remove_repeated_passages(frame(spark, texts), group_bytes=group_bytes).collect()
    assert {r[0]: ([[s.begin, s.end] for s in r[1]], bytes(r[2])) for r in found} == brute_cut(texts)


def test_passages_repeat_between_rows_whatever_their_ids(spark):
    shared, own = "shared words " * 6, "some other words that only one text has, and no more"
    rows = [("b", shared), ("a", own + shared), ("a", None), (None, shared), (None, own)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id string, text string, _key int")
    found = repeated_spans.remove_repeated_passages(docs).collect()
    assert sorted(((r.doc_id, bytes(r.kept).decode()) for r in found), key=str) == sorted(
        [("b", ""), ("a", own + shared), ("a", ""), (None, ""), (None, "")], key=str
    )


def test_what_is_left_of_the_documents_of_a_folder(spark, small_dir):
    texts = {r.doc_id: r.text for r in table(spark, small_dir, "documents").collect()}
    expected = {
        key: (len((texts[key] or "").encode()), sum(e - b for b, e in spans), len(spans), hashlib.sha256(kept).hexdigest())
        for key, (spans, kept) in brute_cut(texts).items()
    }
    assert {r[0]: tuple(r[1:5]) for r in documents_without_repeats(spark, small_dir).collect()} == expected


def test_no_documents_have_no_repeats(spark):
    assert repeated_spans.remove_repeated_passages(frame(spark, {})).collect() == []
