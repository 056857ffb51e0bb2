"""The corpus pipeline on a folder of tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from ordermart.llm.queries import table


def test_stages_only_drop_documents_and_keep_their_columns(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir).checkpoint()
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        assert kept.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        assert 0.8 * docs.count() <= kept.count() <= docs.count()
        docs = kept
    tokens = corpus_pipeline.run(spark, small_dir)
    assert {r.doc_id for r in tokens.collect()} == {r.doc_id for r in docs.collect()}


def test_stages_pass_on_columns_that_clash_with_their_own(spark, small_dir):
    docs = table(spark, small_dir, "documents").withColumns({name: F.lit(None).cast("string") for name in ("score", "simhash", "_id", "keep_id", "_row_key")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns and kept.count() > 0


def test_stages_take_empty_documents(spark, small_dir):
    docs = table(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0


def test_repeated_rows_and_missing_ids_are_dropped_like_others(spark, small_dir):
    item = table(spark, small_dir, "benchmark").first().text
    text = lambda seed: " ".join(f"w{seed * i * i % 997}" for i in range(1, 80))  # made-up words
    rows = [(1, text(3))] * 3 + [(None, text(3)), (None, text(5)), (None, text(5)), (2, text(7)), (2, text(11)), (None, f"{text(13)} {item}"), (None, text(7) + " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, small_dir).checkpoint()
    kept = sorted((r.doc_id or 0, r.text.strip()) for r in docs.collect())
    assert kept == sorted([(1, text(3)), (0, text(5)), (2, text(7)), (2, text(11))])


def test_source_mix_adds_up_before_and_after_the_stages(spark, small_dir):
    docs, steps = table(spark, small_dir, "documents"), {}
    for row in corpus_pipeline.source_mix(spark, small_dir).collect():
        total = steps.setdefault(row.step, [0, 0, 0])
        for i, value in enumerate((row.documents, row.characters, row.tokens)):
            total[i] += value
    assert sorted(steps) == list(range(len(corpus_pipeline.STAGES) + 1))
    assert steps[0][:2] == list(docs.agg(F.count("*"), F.sum(F.length("text"))).first())
    assert all(after <= before for i in range(5) for after, before in zip(steps[i + 1], steps[i]))
    tokens = corpus_pipeline.run(spark, small_dir)
    assert [steps[5][0], steps[5][2]] == list(tokens.agg(F.count("*"), F.sum(F.size("ids"))).first())
