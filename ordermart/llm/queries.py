"""The operations of this package applied to whole tables of a folder, with their production parameters.

Each function takes the session and the folder that holds the tables
(``documents.parquet`` and so on) and returns one row per document or page.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    byte_bpe, decontaminate, exact_dedup, html_text, language_id, phrases, quality_rules, repeated_spans, simhash,
    token_counts, toxicity, warc,
)
from ordermart.session import new_run_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Personal data and secrets that are replaced before training, and what stands in for them.
REDACTIONS = {
    r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+": "<EMAIL>",
    r"\+\d{1,3} ?\(\d{2,4}\) ?\d{3}-\d{4}": "<PHONE>",
    r"(?i:(?<=\b(?:password|token|secret|key) ?= ?\"?)[\w-]{12,})": "<SECRET>",
    r"\b(?:\d{1,3}\.){3}\d{1,3}\b": "<ADDRESS>",
    r"\b\d{13,16}\b": "<CARD>",
}


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The multilingual rank file in the folder of tokenizer files, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and return each record's payload facts."""
    pages = table(spark, source_dir, "pages")
    kind = pages.schema["page_id"].dataType
    archives = warc.write_archives(pages, new_run_dir(spark, "web_archives"))
    return warc.read_archives(archives, payloads=False).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "target_uri", "problem",
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The document that stays for each document's text, with the digest of the normalised text."""
    docs = table(spark, source_dir, "documents")
    digests = docs.withColumn("text_sha256", exact_dedup.text_digest(F.col("text")))
    found = exact_dedup.exact_duplicates(digests, carry=["text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def redacted_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document before and after personal data and secrets are replaced."""
    ranks = rank_file()
    trees = token_counts.build_trees(table(spark, source_dir, "documents"), ranks)
    edits = token_counts.pattern_edits(REDACTIONS, hint=r"[\d@=]")
    return token_counts.apply_edits(trees, ranks, edits).select(
        "doc_id", "n_tokens_before", "n_tokens", F.length("text").cast("long").alias("n_chars"), "encoded_chars"
    )


def benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items as a question and an answer: the last sentence is the answer where there are several."""
    items = table(spark, source_dir, "benchmark")
    last = F.regexp_extract("text", r"(?s)[.!?]\s+(\S[^.!?]*[.!?]*\s*)$", 1)
    return items.withColumn("answer", last).select(
        "item_id", F.expr("left(text, length(text) - length(answer))").alias("question"), "answer"
    )


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with the evidence."""
    return decontaminate.contaminated_documents(
        table(spark, source_dir, "documents"), benchmark_items(spark, source_dir)
    )


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing passages of 50 bytes and more that earlier documents hold takes from and leaves of each document."""
    cut = repeated_spans.remove_repeated_passages(table(spark, source_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from training."""
    docs = table(spark, source_dir, "documents")
    labels = table(spark, source_dir, "labels").where(fold("doc_id", 3) != 1)
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, labels))
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as counts and digests."""
    ranks = rank_file()
    encoded = byte_bpe.encode(table(spark, source_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def article_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, source_dir, "pages")
    texts = html_text.extract_text(pages, carry=["url"])
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = table(spark, source_dir, "documents")
    learned = language_id.learn_dictionaries(docs.where(fold("doc_id", 4) != 2))
    return language_id.identify_language(docs, learned).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, source_dir, "documents"), min_count=30, top=2000)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document, the filter on length and repetition, and which documents stay."""
    judged = quality_rules.judge_quality(table(spark, source_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality",
    )
