"""Language, toxicity and decontamination: held-out accuracy on the tables, exactness on made-up rows."""

import os
import random

from ordermart.llm import decontaminate, language_id, toxicity
from ordermart.llm.queries import contaminated_documents, document_languages, document_toxicity, table
from tests.conftest import data_root


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    found = document_languages(spark, folder).where("held_out").join(table(spark, folder, "documents"), "doc_id")
    rows = found.where("lang is not null").select("lang", "lang_pred", "score").collect()
    assert sum(r[0] == r[1] for r in rows) >= 0.98 * len(rows) > 2000
    assert all(0 <= r[2] <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, None, "en", 1.0), (2, "", "en", 1.0), (3, "12 %%", None, 1.0), (4, "the cat and the dog", "en", 1.0), (5, "der Hund und die Katze", "de", 1.0)],
        "doc_id long, text string, lang string, score double",
    )
    learned = language_id.learn_dictionaries(docs)
    assert set(learned) == {"en", "de"}
    found = {r.doc_id: (r.lang_pred, r.rejected) for r in language_id.identify_language(docs, learned).collect()}
    assert [found[k] for k in (1, 2, 3)] == [("und", True)] * 3 and found[5][0] == "de"
    assert language_id.learn_dictionaries(docs.limit(0)) == {}
    assert {r.lang_pred for r in language_id.identify_language(docs, {}).collect()} == {"und"}


def test_languages_with_one_document_do_not_disturb_the_others(spark):
    # Two languages of made-up words, and two more with a single short document each.
    draw = random.Random(1)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(300)] for lang, letters in (("aa", "aeioulnrst"), ("bb", "aeioudgkmz"))}
    texts = [(lang, " ".join(draw.choices(own, k=60))) for lang, own in words.items() for _ in range(300)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate([*texts, ("cc", "12 %%"), ("dd", "xyx wyw")])], "doc_id long, lang string, text string")
    learned = language_id.learn_dictionaries(docs.where("doc_id % 2 = 0 or doc_id >= 600"))
    assert set(learned) == {"aa", "bb", "dd"}
    found = language_id.identify_language(docs.where("doc_id % 2 = 1 and doc_id < 600"), learned, carry=["lang"]).collect()
    assert sum(r.lang_pred == r.lang and not r.rejected for r in found) >= 0.98 * len(found) == 0.98 * 300


def test_a_language_of_many_copies_is_learned(spark):
    # Made-up words: few texts of one language, repeated very often, beside many different ones of another.
    draw = random.Random(2)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(300)] for lang, letters in (("aa", "aeioulnrst"), ("bb", "aeioudgkmz"))}
    texts = {lang: [" ".join(draw.choices(own, k=60)) for _ in range(n)] for (lang, own), n in zip(words.items(), (20, 600), strict=True)}
    rows = spark.createDataFrame([(lang, text) for lang, own in texts.items() for text in own], "lang string, text string")
    copies = spark.range(100_000).selectExpr("id", "id % 20 as n").join(rows.where("lang = 'aa'").selectExpr("text", "lang", "row_number() over (order by text) - 1 as n"), "n")
    docs = copies.select("lang", "text").unionByName(rows.where("lang = 'bb'"))
    learned = language_id.learn_dictionaries(docs)
    assert len({len(content.split()) for content in learned.values()}) == 2 and len(learned["aa"].split()) > 800
    new = spark.createDataFrame([(i, " ".join(draw.choices(words["aa"], k=60))) for i in range(50)], "doc_id long, text string")
    assert sum(r["lang_pred"] == "aa" for r in language_id.identify_language(new, learned).collect()) >= 45


def test_toxicity_of_held_out_documents(spark, medium_dir):
    labels = table(spark, medium_dir, "labels")
    rows = document_toxicity(spark, medium_dir).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    assert sum(r[0] == r[1] for r in rows) >= 0.9 * len(rows) > 90


def test_toxicity_tolerates_inserted_and_spaced_letters():
    # Sentences with one mild insult, made up for the test.
    draw = random.Random(1)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    sentence = lambda *more: " ".join(draw.sample([*draw.choices(words, k=12), *more], 12 + len(more)))  # shuffled words
    model = toxicity.fit([*(sentence("blockhead") for _ in range(60)), *(sentence() for _ in range(200))], [True] * 60 + [False] * 200)
    toxic = [f"{sentence()} {insult} {sentence()}" for insult in ("blockhead", "Blockhead!", "blockxhead", "bloockhead", "b l o c k h e a d", "b.l.o.c.k.h.e.a.d")]
    assert (model.score(toxic) > 0.7).all()
    assert (model.score([sentence() for _ in range(50)] + [None, "", "!"]) < 0.5).all()


def test_toxicity_learns_insults_that_are_rare_or_stand_in_clean_texts():
    # Sentences with mild insults, made up for the test; one is frequent and sometimes quoted, the others are in few texts each.
    draw = random.Random(1)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    sentence = lambda *more: " ".join(draw.sample([*draw.choices(words, k=12), *more], 12 + len(more)))  # shuffled words
    rare = ["dimwit", "chump", "fathead", "buffoon"]
    toxic = [sentence("blockhead") for _ in range(1500)] + [sentence(insult) for insult in rare for _ in range(8)]
    clean = [sentence() for _ in range(3000)] + [sentence("blockhead") for _ in range(5)]
    model = toxicity.fit([*toxic, *clean], [True] * len(toxic) + [False] * len(clean))
    assert (model.score([sentence(insult) for insult in ("blockhead", *rare)]) > 0.7).all()
    assert (model.score([sentence() for _ in range(50)]) < 0.5).all()


def test_training_without_labels_calls_nothing_toxic():
    assert toxicity.fit([], []).score(["anything", None]).max() < 0.1


def test_search_finds_every_item_above_the_threshold():
    draw = random.Random(1)
    words = [f"w{int(draw.paretovariate(0.6)) % 900}" for _ in range(20_000)]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 40))), None) for i in range(300)]
    index = decontaminate.ItemIndex([*items, (300, None, None), (301, "", "...")])
    for _ in range(400):
        text = " ".join(f"{draw.choice(items)[1]} {' '.join(draw.choices(words, k=20))}" for _ in range(2))
        terms = sorted({index.terms[w] for w in decontaminate.words_of(text) if w in index.terms})
        scores = {}
        for term in terms:
            for item, share in zip(index.items[term], index.shares[term], strict=True):
                scores[item] = scores.get(item, 0) + share
        assert {i for i, _ in index.search(terms)} == {i for i, s in scores.items() if s >= index.min_score - 1e-9}


def test_contaminated_documents_are_those_with_an_item_in_them(spark, medium_dir):
    flat = lambda text: " ".join((text or "").split())  # one line
    items = {r.item_id: flat(r.text) for r in table(spark, medium_dir, "benchmark").collect()}
    docs = {r.doc_id: flat(r.text) for r in table(spark, medium_dir, "documents").select("doc_id", "text").collect()}
    expected = {(d, i) for d, text in docs.items() for i, item in items.items() if item in text}
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(spark, medium_dir).collect()} == expected != set()


def test_question_and_answer_must_both_be_there(spark):
    question, answer = "what is the tallest tower in the old town of tallinn", "the tower of saint olaf church"
    items = spark.createDataFrame([(7, question, answer, "s"), (8, None, None, "s")], "item_id long, question string, answer string, score string")
    texts = {1: f"so {question.upper()}? {answer}.", 2: f"{question}? nobody knows", 3: answer, 4: None, 5: "", 6: "word " * 5000 + f"{question} {answer}"}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, item int")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated_documents(docs, items).collect()} == {(1, 7), (6, 7)}
    assert decontaminate.contaminated_documents(docs, items.limit(0)).collect() == []
    assert decontaminate.contaminated_documents(docs.limit(0), items).collect() == []


def test_matches_do_not_depend_on_how_the_benchmark_is_split(spark):
    draw = random.Random(4)
    words = [f"w{int(draw.paretovariate(0.7)) % 2000}" for _ in range(20_000)]
    items = [(f"item {i}", " ".join(draw.choices(words, k=draw.randint(8, 60))), " ".join(draw.choices(words, k=4))) for i in range(300)]
    texts = []
    for i, (_, question, answer) in enumerate(items):
        parts = question.split()
        quoted = parts[: len(parts) - draw.randint(0, 4)]  # most items are quoted in part
        texts.append((None if i % 50 == 0 else f"doc {i}", " ".join([*draw.choices(words, k=30), *quoted, answer])))
    docs = spark.createDataFrame(texts, "doc_id string, text string")
    bench = spark.createDataFrame(items, "item_id string, question string, answer string")
    size = sum(len(f"{q} {a}") for _, q, a in items)
    found = [
        sorted(map(tuple, decontaminate.contaminated_documents(docs, bench, index_bytes=b).collect()), key=str)
        for b in (size + 1, size // 7)
    ]
    assert found[0] == found[1] and 100 < len(found[0])
