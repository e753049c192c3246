"""Score toxicity with a weighted finite-state grammar of insulting and threatening clauses.

Words are tagged from a lexicon, and ``toxic_grammar`` assigns each clause a weight: high for "you
are an idiot", low for "you are not an idiot" and "he said you are an idiot". A text's score is
computed from its total clause weight and its length. Labels are used to extend the lexicon with
corpus-specific insults, in any language, and to calibrate the score. Scoring needs no shuffle.

Rows are scored independently. Null texts, empty texts and texts with no matching clause score 0.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import run_start_mask, parent_indices
from skyledger.llm.corpus import get_valid_labels, select_texts
from skyledger.llm.tasks import apply_to_texts, broadcast_model, text_chunks
from skyledger.llm.toxic_grammar import LEXICON, Tag, build_clause_grammar
from skyledger.llm.transducers import Acceptor
from skyledger.llm.words import (
    PUNCTUATION_PATTERN,
    TokenizedTexts,
    split_normalized_words,
    split_words,
)
from skyledger.operators.grouping import summarize
from skyledger.scratch import materialize, temporary_results

# A term is either a word or a stem followed by "*", which matches any longer word with that prefix.
_STEM_LENGTHS = (7, 6, 5, 4, 3)
# Select candidate terms that score at least this fraction of the top candidate in a toxic text.
_NAMED_SHARE = 1 / 3
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class ToxicityModel:
    """Additional lexicon terms and logistic regression coefficients (see ``_features``).

    The defaults flag a single plain insult in a text of any length.
    """

    insults: Sequence[str] = ()
    coefficients: Sequence[float] = (0.5, 2.0, 0.0)

    def assess(self, chunk: pa.Array) -> pa.StructArray:
        """Return the ``score``, total clause ``weight`` and ``length`` of each text."""
        words = _tokenize(chunk)
        terms, term_tags = self._lexicon
        tags_by_form = (
            term_tags.take(pc.index_in(form, terms))
            for form in _iter_words_and_stems(words.vocabulary)
        )
        tags = (
            pc.coalesce(*tags_by_form).fill_null(int(Tag.OTHER)).to_numpy()[words.codes]
        )
        bounds = np.union1d(np.flatnonzero(tags == Tag.STOP) + 1, words.offsets)
        # Skip clauses with no insult, slight or threat, since the grammar would reject them.
        trigger_positions = np.flatnonzero(
            np.isin(tags, [Tag.INSULT, Tag.SLIGHT, Tag.THREAT])
        )
        clause_indices = np.unique(
            np.searchsorted(bounds, trigger_positions, "right") - 1
        )
        spans = zip(bounds[clause_indices], bounds[clause_indices + 1], strict=True)
        clause_weights = [
            self._grammar.total_weight(tags[start:end].tolist()) for start, end in spans
        ]
        text_indices = (
            np.searchsorted(words.offsets, bounds[clause_indices], "right") - 1
        )
        weights = np.bincount(text_indices, clause_weights, len(chunk)).astype(float)
        scores = np.zeros(len(chunk))
        matched = weights > 0
        features = _features(weights[matched], words.counts[matched])
        scores[matched] = _sigmoid(features @ self.coefficients)
        columns = {"score": scores, "weight": weights, "length": words.counts}
        return pa.record_batch(columns).to_struct_array()

    @cached_property
    def _lexicon(self) -> tuple[pa.Array, pa.Array]:
        tags = {word: tag for tag, words in LEXICON.items() for word in words.split()}
        tags |= dict.fromkeys(self.insults, Tag.INSULT)
        return pa.array(tags), pa.array(map(int, tags.values()), pa.int8())

    @cached_property
    def _grammar(self) -> Acceptor:
        return build_clause_grammar()


@temporary_results()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 30_000,
    least_uses: int = 4,
    least_precision: float = 0.8,
) -> ToxicityModel:
    """Fit a model on documents with a binary ``toxic`` label. With no labels, return the default.

    At most ``sample_rows`` labelled documents are sampled by a hash of their ids. Texts are
    deduplicated, and documents without an unambiguous label are ignored. A term is a candidate if
    it occurs at least ``least_uses`` times in toxic texts and those make up at least
    ``least_precision`` of all its occurrences; a word counts once per text. Only the top-scoring
    candidates in each toxic text are selected as insults, so that the other words of a frequently
    copied toxic text do not become false positives.
    """
    sample = (
        get_valid_labels(labels, "toxic")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
    )
    labelled = select_texts(docs).join(F.broadcast(sample), "doc_id")
    examples = materialize(labelled.select("text", "label").distinct())
    insults = _select_insult_terms(examples, least_uses, least_precision)
    scored = examples.select(
        "label", _assessment_column(docs.sparkSession, ToxicityModel(insults))
    )
    training_table = scored.select("found.weight", "found.length", "label").toArrow()
    weights, lengths, is_toxic = map(
        np.asarray, training_table.filter(pc.field("weight") > 0).columns
    )
    return ToxicityModel(
        insults, _fit_logistic_regression(_features(weights, lengths), is_toxic)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id``, toxicity ``score`` and total clause ``weight`` of each row."""
    scored = docs.select("doc_id", _assessment_column(docs.sparkSession, model))
    return scored.select("doc_id", "found.score", "found.weight")


def _assessment_column(spark: SparkSession, model: ToxicityModel) -> Column:
    model_broadcast = broadcast_model(spark, model)
    schema = "score DOUBLE, weight DOUBLE, length LONG"
    return apply_to_texts(
        lambda chunk: model_broadcast.value.assess(chunk), "text", schema
    ).alias("found")


def _select_insult_terms(
    examples: DataFrame, least_uses: int, least_precision: float
) -> list[str]:
    term_counts = examples.mapInArrow(
        _count_terms, "term STRING, toxic LONG, uses LONG"
    )
    candidates = (
        summarize(term_counts, ["term"], toxic="sum(toxic)", uses="sum(uses)")
        .filter(f"toxic >= {least_uses} AND toxic >= uses * {least_precision}")
        .selectExpr("term", "toxic", "toxic * pow(toxic / uses, 4) AS merit")
    )
    toxic_examples = examples.filter("label = 1").select(
        F.xxhash64("text").alias("example"), "text"
    )
    selected_terms = (
        toxic_examples.mapInArrow(_list_terms, "example LONG, term STRING")
        .join(materialize(candidates), "term")
        .withColumn("best", F.max("merit").over(Window.partitionBy("example")))
        .filter(F.col("merit") >= F.col("best") * _NAMED_SHARE)
    )
    scores = dict(selected_terms.select("term", "merit").distinct().collect())
    # A stem that scores no higher than a longer term it matches mostly adds false positives.
    stems = ((term, f"{term[:length]}*") for term in scores for length in _STEM_LENGTHS)
    overbroad_stems = {
        stem
        for term, stem in stems
        if stem != term and scores.get(stem, 0) <= scores[term]
    }
    return sorted(scores.keys() - overbroad_stems)


def _features(weights: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, log weight, and log length relative to a typical text."""
    return np.column_stack(
        [np.ones(len(weights)), np.log(weights), np.log(lengths / 200)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit coefficients by damped Newton steps, with a unit Gaussian prior around the defaults."""
    coefficients = prior = np.array(ToxicityModel().coefficients)
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (labels - probabilities) - (coefficients - prior)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / max(1, np.abs(step).max())
    return coefficients.tolist()


def _tokenize(chunk: pa.Array) -> TokenizedTexts:
    """Split into lowercase words and punctuation, mapping "n't" to "not" and newlines to periods."""
    expanded = pc.replace_substring_regex(pc.utf8_lower(chunk), r"['’]t\b", " not")
    normalized = pc.replace_substring(expanded, "\n", ".")
    return split_words(
        pc.replace_substring_regex(normalized, PUNCTUATION_PATTERN, r" \0 ")
    )


def _iter_words_and_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems, longest first. A stem is null unless its word is longer."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in _STEM_LENGTHS:
        wildcard = pc.if_else(pc.greater(lengths, length), "*", None)
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), wildcard, ""
        )


def _find_term_occurrences(chunk: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a chunk's distinct terms, and the text index and term index of each occurrence.

    Words are deduplicated within each text.
    """
    words = split_normalized_words(chunk)
    terms = pa.concat_arrays(
        _iter_words_and_stems(words.vocabulary)
    ).dictionary_encode()
    pairs = np.sort(parent_indices(words.offsets) << 32 | words.codes)
    pairs = pairs[run_start_mask(pairs)]
    codes_by_word = (
        terms.indices.fill_null(-1).to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1)
    )
    codes = codes_by_word[:, pairs & 0xFFFFFFFF]
    text_indices = np.broadcast_to(pairs >> 32, codes.shape)
    return terms.dictionary, text_indices[codes >= 0], codes[codes >= 0]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        terms, text_indices, codes = _find_term_occurrences(chunk["text"])
        toxic_counts = np.bincount(
            codes[chunk["label"].to_numpy()[text_indices] == 1], minlength=len(terms)
        )
        yield pa.record_batch(
            {"term": terms, "toxic": toxic_counts, "uses": np.bincount(codes)}
        )


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        terms, text_indices, codes = _find_term_occurrences(chunk["text"])
        yield pa.record_batch(
            {"example": chunk["example"].take(text_indices), "term": terms.take(codes)}
        )
