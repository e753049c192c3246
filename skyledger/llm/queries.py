"""Queries that run each operator, with its production settings, on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of them, and ``benchmark`` (item_id, text). Each model holds out one
fold of the documents for evaluation, flagged as ``held_out`` in the result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe
from skyledger.llm.corpus import in_fold
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.katz import fit_katz, score_texts
from skyledger.llm.language import fit_languages, identify_languages
from skyledger.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from skyledger.llm.quality import (
    MIN_QUALITY_SCORE,
    fit_quality,
    quality_score,
    text_statistics,
)
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.token_store import read_documents, write_tokens
from skyledger.llm.toxicity import fit_toxicity, score_toxicity
from skyledger.scratch import materialize, new_work_folder
from skyledger.sources.inputs import read_input_table, read_input_tables


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents."""
    docs = read_input_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a 0.8 similarity threshold."""
    docs = read_input_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=4)).drop(
        "row_key"
    )


def stored_tokens(spark: SparkSession, data_dir: str, eos_id: int = 2) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and summarize each document."""
    path = new_work_folder(spark, "tokens")
    write_tokens(read_input_table(spark, data_dir, "documents"), path, eos_id)
    return read_documents(spark, path).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200 bytes or more; return per-document counts and a digest of the rest."""
    return remove_repeats(read_input_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the text they decode to."""
    return bpe.encode(
        read_input_table(spark, data_dir, "documents"), decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, training on 80% of the labels."""
    docs, labels = read_input_tables(spark, data_dir, "documents", "labels")
    held_out = in_fold(0, 5)
    features = materialize(docs.select("doc_id", text_statistics().alias("statistics")))
    model = fit_quality(features, labels.filter(~held_out))
    scored = features.select(
        "doc_id", quality_score(model, "statistics").alias("score")
    )
    return _select_predictions(scored, held_out, MIN_QUALITY_SCORE)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark contamination, returning one row per document and matching item."""
    return find_contamination(
        *read_input_tables(spark, data_dir, "documents", "benchmark")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on 6/7 of the corpus."""
    docs = read_input_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = fit_katz(docs.filter(~held_out), new_work_folder(spark, "katz"))
    train_tokens = F.lit(model.tables[0].tokens).cast("long").alias("train_tokens")
    count_cols = ["n_tokens", "n_known", train_tokens]
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, learning insults from 80% of the labels."""
    docs, labels = read_input_tables(spark, data_dir, "documents", "labels")
    held_out = in_fold(0, 5)
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return _select_predictions(scored, held_out, 0.5)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
