"""A training corpus from raw documents: filter, de-duplicate, decontaminate, tokenize.

``STAGES`` are applied in order.  Each takes the session, the documents that
the stage before kept, and the folder of source tables; its result is written
as Parquet to the shared folder and read back for the next one, so a lost
executor never repeats more than one stage.  Documents may lack an id or share
one: stages drop rows, not ids.
"""

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import byte_bpe, decontaminate, exact_dedup, language_id, simhash
from ordermart.llm.queries import benchmark_items, rank_file, table
from ordermart.llm.row_keys import ROW, with_row_keys
from ordermart.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; the others get the predicted one."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct(*others).alias("others"))
    found = language_id.identify_language(rows, language_id.learn_dictionaries(docs), carry=["text", "others"])
    kept = {name: F.col("others")[name] for name in others} | {"lang": F.col("lang_pred")}
    return found.where("not rejected").select(*[kept.get(name, F.col(name)).alias(name) for name in docs.columns])


def without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents but for the rows whose ``ROW`` keys ``find`` returns."""
    rows = with_row_keys(docs.withColumnRenamed(ROW, f"{ROW}_before"))
    return rows.join(find(rows).select(ROW), ROW, "left_anti").drop(ROW).toDF(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each text."""
    return without(docs, lambda rows: exact_dedup.exact_duplicates(rows, ROW).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    later = F.col(ROW) != F.col("component_id")
    return without(docs, lambda rows: simhash.near_duplicates(rows, shingle_words=3, max_bits=2, key=ROW).where(later))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = benchmark_items(spark, sf_dir)
    return without(docs, lambda rows: decontaminate.contaminated_documents(rows, items, key=ROW))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, ready for training, beside its other columns but the text."""
    others = [name for name in docs.columns if name not in ("doc_id", "text", "ids")]
    return byte_bpe.encode(docs, rank_file(), carry=others)


STAGES = [
    ("language_identification", keep_known_languages),
    ("exact_deduplication", drop_exact_duplicates),
    ("near_deduplication", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def stage_results(spark: SparkSession, docs: DataFrame, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """Apply the stages to documents one by one; yields each one's name and stored rows."""
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's rows."""
    *_, (_, docs) = stage_results(spark, table(spark, sf_dir, "documents"), sf_dir)
    return docs


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each source and language adds to the corpus, in the folder's documents (step 0) and after every stage.

    Documents are measured once, before the first stage, and carry their figures
    through all of them.  The language is the labelled one in step 0 and the
    predicted one afterwards; sources and languages may be NULL.
    """
    docs = table(spark, sf_dir, "documents")
    columns = [name for name in docs.columns if name != "doc_id"]
    measured = new_run_dir(spark, "measured_documents")
    byte_bpe.encode(docs, rank_file(), carry=columns).select(
        *docs.columns, F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("_characters"),
        F.size("ids").cast("long").alias("_tokens")).write.parquet(measured)
    docs = spark.read.parquet(measured)
    steps = [("documents", docs), *stage_results(spark, docs, sf_dir)]
    return reduce(DataFrame.unionByName, [
        rows.groupBy(F.lit(step).alias("step"), F.lit(name).alias("stage"), "source", "lang").agg(
            F.count(F.lit(1)).alias("documents"), F.sum("_characters").alias("characters"), F.sum("_tokens").alias("tokens"))
        for step, (name, rows) in enumerate(steps)])
