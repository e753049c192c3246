"""Shared column expressions and helpers for document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def row_key() -> Column:
    """Build a join key from a 128-bit hash of ``doc_id`` and ``text``.

    Unlike ``doc_id``, the key is never null and is shared only by duplicate rows.
    """
    content = F.concat(
        text_or_empty(F.col("doc_id").cast("string")), F.lit(":"), text_or_empty()
    )
    return F.unhex(F.sha2(content, 256).substr(1, 32))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row is in ``fold``. Folds are assigned deterministically by CRC-32 of ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_valid_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null, non-binary and conflicting labels."""
    typed_df = labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
    return (
        typed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
