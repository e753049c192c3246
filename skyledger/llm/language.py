"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are interleaved with one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask
of the languages that contain it. A text's hits are counted per language and corrected for each
filter's false-positive rate, and the language with the highest score is predicted.

Training counts the n-grams of all labelled texts, with map-side pre-aggregation. Only the
fixed-size filter is collected to the driver. Prediction requires no shuffle.

Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the
model has no languages. Ties are broken by most training text, then by language name.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    strings_to_buffers,
    splitmix64,
    sizes_to_offsets,
    segment_sums,
)
from skyledger.llm.corpus import text_or_empty
from skyledger.llm.tasks import apply_to_texts, broadcast_model, text_chunks
from skyledger.llm.words import split_normalized_words
from skyledger.scratch import materialize, temporary_results
from skyledger.sources.literals import literal_rows

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_NUM_PROBES = 3
_NON_LETTER_PATTERN = r"[^\pL\pM\s]"


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters with language ``i`` in bit ``i % 8`` of ``planes[i // 8]``, one byte per slot."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language and n-gram hit rate, corrected for false positives."""
        words = split_normalized_words(texts, _NON_LETTER_PATTERN)
        ngram_hashes, is_valid, offsets = _hash_ngrams(words.vocabulary)
        ngram_counts = words.total(
            segment_sums(is_valid.sum(axis=0, dtype=np.uint8), offsets)
        )
        slots = _probe_slots(ngram_hashes, self.planes.shape[1])
        hit_rates = np.full((len(self.languages) + 1, len(texts)), -np.inf)
        for language_id, fp_rate in enumerate(self.false_positive_rates):
            plane, bit = divmod(language_id, 8)
            if bit == 0:
                masks = (
                    np.bitwise_and.reduce([self.planes[plane][s] for s in slots])
                    * is_valid
                )
            hits = words.total(
                segment_sums((masks >> bit & 1).sum(axis=0, dtype=np.uint8), offsets)
            )
            hit_rates[language_id] = (hits / np.maximum(ngram_counts, 1) - fp_rate) / (
                1 - fp_rate
            )
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        predicted_ids = np.where(
            has_letter, hit_rates.argmax(axis=0), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(predicted_ids)
        scores = hit_rates.max(axis=0).clip(0, 1) * has_letter
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


@temporary_results()
def fit_languages(
    docs: DataFrame,
    slot_bits: int = 21,
    least_rate: float = 2e-6,
    least_share: float = 0.25,
) -> LanguageFilters:
    """Fit filters on ``text`` and ``lang``. Unlabelled rows are skipped; duplicates are counted.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``least_rate``, and at least ``least_share`` of its highest relative frequency in any language.
    Each filter has ``2**slot_bits`` bits.
    """
    labelled = docs.select("lang", text_or_empty().alias("text")).filter(
        "lang IS NOT NULL"
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang STRING, gram LONG, uses LONG"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    languages = totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    language_rows = [(*row, language_id) for language_id, row in enumerate(languages)]
    languages_df = literal_rows(
        docs.sparkSession, language_rows, "lang STRING, total LONG, language LONG"
    )
    selected_ngrams = (
        counts.join(F.broadcast(languages_df), "lang")
        .withColumn("rate", F.col("uses") / F.col("total"))
        .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
        .filter(
            F.col("rate")
            >= F.greatest(F.col("highest") * least_share, F.lit(least_rate))
        )
    )
    num_slots = 1 << slot_bits
    planes = _build_filter_planes(
        selected_ngrams.select("language", "gram"), len(languages), num_slots
    )
    set_bit_counts = [
        np.count_nonzero(planes[n // 8] & 1 << n % 8) for n in range(len(languages))
    ]
    fill_ratios = np.array(set_bit_counts) / (num_slots + 1)
    return LanguageFilters(
        [row.lang for row in languages], planes, fill_ratios**_NUM_PROBES
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, including duplicates and null IDs."""
    broadcast_filters = broadcast_model(docs.sparkSession, filters)
    prediction = apply_to_texts(
        lambda texts: broadcast_filters.value.identify(texts),
        "text",
        "lang_pred STRING, score DOUBLE",
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def _build_filter_planes(
    selected_ngrams: DataFrame, num_languages: int, num_slots: int
) -> np.ndarray:
    """Build the filters' byte planes, merging bits into 64-bit words in Spark before collecting."""

    def emit_bit_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plane, bit = np.divmod(batch["language"], 8)
            for slots in _probe_slots(
                batch["gram"].to_numpy().view(np.uint64), num_slots
            ):
                yield pa.record_batch({"bit": (plane * num_slots + slots) * 8 + bit})

    merged = (
        selected_ngrams.mapInArrow(emit_bit_indices, "bit LONG")
        .groupBy(F.expr("bit DIV 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    words = np.zeros((math.ceil(num_languages / 8), num_slots // 8), "<i8")
    words.flat[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return words.view(np.uint8)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        for lang in chunk["lang"].unique():
            words = split_normalized_words(
                chunk["text"].filter(pc.equal(chunk["lang"], lang)), _NON_LETTER_PATTERN
            )
            ngram_hashes, is_valid, offsets = _hash_ngrams(words.vocabulary)
            weights = np.repeat(
                np.bincount(words.codes).astype(float), np.diff(offsets)
            )
            for hashes, mask in zip(ngram_hashes.view(np.int64), is_valid, strict=True):
                encoded = pa.array(hashes[mask]).dictionary_encode()
                counts = np.bincount(encoded.indices, weights[mask]).astype(np.int64)
                columns = [pa.repeat(lang, len(counts)), encoded.dictionary, counts]
                yield pa.record_batch(columns, names=["lang", "gram", "uses"])


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the character n-grams of space-padded words, with one row per n-gram length.

    Also returns a mask of the n-grams that lie within a single word, and each word's column offset.
    """
    padded = pc.binary_join_element_wise("", vocabulary, "", " ")
    offsets = sizes_to_offsets(pc.utf8_length(padded))
    concatenated = (
        strings_to_buffers(padded)[0].tobytes().decode() + " " * _MAX_NGRAM_LENGTH
    )
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
    num_chars = offsets[-1]
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(num_chars)
    ngram_hashes = np.empty((_MAX_NGRAM_LENGTH, num_chars), np.uint64)
    hashes = np.zeros(num_chars, np.uint64)
    for i in range(_MAX_NGRAM_LENGTH):
        ngram_hashes[i] = hashes = splitmix64(hashes + code_points[i : i + num_chars])
    is_valid = remaining_chars > np.arange(_MAX_NGRAM_LENGTH)[:, None]
    is_valid[0] &= code_points[:num_chars] != ord(" ")
    return ngram_hashes, is_valid, offsets


def _probe_slots(ngram_hashes: np.ndarray, num_slots: int) -> list[np.ndarray]:
    """Compute the n-grams' slot indices for each probe using double hashing."""
    start = ngram_hashes.astype(np.uint32)
    step = (ngram_hashes >> 32).astype(np.uint32) | 1
    return [(start + probe * step) & (num_slots - 1) for probe in range(_NUM_PROBES)]
