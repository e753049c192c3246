"""Corpus pipeline: quality filter, document and substring deduplication, decontamination, BPE.

Every stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except tokenization preserve the input schema, including any extra columns.

The first stage drops null and empty texts, and the second removes duplicate rows. Nulls in other
columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.quality import (
    MIN_QUALITY_SCORE,
    fit_quality,
    quality_score,
    text_statistics,
)
from skyledger.llm.repeats import drop_repeats
from skyledger.scratch import temporary_results, new_work_folder
from skyledger.sources.inputs import read_input_table, read_input_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    training_docs, labels = read_input_tables(spark, sf_dir, "documents", "labels")
    model = fit_quality(
        training_docs.select("doc_id", text_statistics().alias("statistics")), labels
    )
    return docs.filter(quality_score(model, text_statistics()) >= MIN_QUALITY_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingles, 0.8 similarity), keeping the lowest ``doc_id``."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and recompute ``n_chars``."""
    return drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_input_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each ``doc_id`` with its BPE token ``ids``, ``decoded`` text and ``n_tokens``."""
    return bpe.encode(docs, decoded=True).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet."""
    docs = read_input_table(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        with temporary_results():
            stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
