"""Byte-level BPE against the tiktoken library, and edit-aware counts against encoding the edited text."""

import os
import random

import pytest
import tiktoken

from ordermart.llm import byte_bpe, token_counts
from ordermart.llm.queries import rank_file

PIECES = ["a", "the", " ", "  ", "\n", "\t\n ", "'", "'s", "'ll", "é", "ñ", "日本", "😀", "‍", "12", "--", "===", "<|endoftext|>", "\x00"]


@pytest.fixture(scope="module")
def own():
    return byte_bpe.tokenizer(rank_file())


@pytest.fixture(scope="module")
def expected():
    ranks = byte_bpe.read_ranks(rank_file(os.environ["TOKENIZER_DIR"]))
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def made_up_text(draw, most=40):
    return "".join(draw.choice(PIECES) for _ in range(draw.randint(0, most)))


def test_encodes_as_tiktoken_does_in_portions_of_any_size(own, expected, monkeypatch):
    draw = random.Random(1)
    texts = [made_up_text(draw) for _ in range(3000)]
    for portion in (1, 7, 1 << 20):
        monkeypatch.setattr(byte_bpe, "PORTION", portion)
        found = own.encode(texts)
        assert [ids.tolist() for ids in found] == [expected(text) for text in texts]
    assert [own.decode(ids).decode() for ids in found] == texts


def test_encode_and_decode_documents(spark, own, expected):
    texts = {1: None, 2: "", 3: "naïve 😀 café", 4: "naïve 😀 café", 5: "word " * 50_000}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, ids int")
    encoded = byte_bpe.encode(docs, rank_file(), with_offsets=True)
    for row in byte_bpe.decode(encoded, rank_file()).collect():
        text = texts[row.doc_id] or ""
        assert list(row.ids) == expected(text) and bytes(row.decoded).decode() == text
        data = text.encode()
        starts = [len(b"".join(own.bytes_of[i] for i in row.ids[:n])) for n in range(min(20, len(row.ids)))]
        assert list(row.offsets[:20]) == [len((data[:s] + b"\x80").decode(errors="ignore")) - (data[s] >> 6 == 2) for s in starts]
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), rank_file()), rank_file()).collect() == []


def test_edits_keep_counts_right(own, expected, monkeypatch):
    draw = random.Random(2)
    for _ in range(2000):
        monkeypatch.setattr(token_counts, "LEAF_PIECES", draw.choice([1, 2, 3, 8]))
        text = made_up_text(draw)
        tree = token_counts.TokenTree(own, text, *token_counts.leaves_of(own, [text])[0])
        for _ in range(3):
            begin = draw.randint(0, len(text))
            end = min(len(text), begin + draw.choice([0, 1, 3, 20]))
            new = made_up_text(draw, 3)
            text = text[:begin] + new + text[end:]
            tree.replace(begin, end, new)
            assert tree.leaves()[0] == text and tree.n_tokens == len(expected(text))


def test_edit_documents(spark, expected):
    # The address is made up for the test.
    texts = {1: None, 2: "", 3: "write to a.b@example.com or x@example.org now", 4: "nothing here", 5: "long text " * 5000 + "z@example.com"}
    docs = spark.createDataFrame([(k, t, "z") for k, t in texts.items()], "doc_id long, text string, edits string")
    trees = token_counts.build_trees(docs, rank_file())
    edits = token_counts.pattern_edits({r"[\w.]+@[\w.]+": "<EMAIL>"}, hint="@")
    found = {r.doc_id: r for r in token_counts.apply_edits(trees, rank_file(), edits).collect()}
    assert found[3].text == "write to <EMAIL> or <EMAIL> now"
    for key, row in found.items():
        assert row.n_tokens_before == len(expected(texts[key] or "")) and row.n_tokens == len(expected(row.text))
    assert found[4].encoded_chars == 0 and 0 < found[5].encoded_chars < 2000
