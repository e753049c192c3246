"""Document quality classifier using regularised quadratic discriminant analysis (QDA).

Each class is a Gaussian over ten transformed text statistics. Its covariance is shrunk towards the
pooled covariance and towards its own diagonal, so a feature with low variance among good documents
cannot cause a rejection on its own. The score is the probability of label 1, computed from the
difference of the two log-densities. Fitting is a single aggregation over all labelled rows, and
scoring needs no shuffle.

Rows are scored independently. Texts that are null or have no words score 0 and are excluded from
training. Unless both labels occur in training, all other texts get the smoothed prior of label 1.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    strings_to_buffers,
    run_start_mask,
    to_list_array,
    parent_indices,
    segment_sums,
)
from skyledger.llm.corpus import get_valid_labels
from skyledger.llm.tasks import apply_to_texts
from skyledger.llm.words import split_words

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_QUALITY_SCORE = 0.3

# The first three features are log-transformed; the rest are square roots of per-word rates.
STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "odd_words",
    "upper_case_words",
    "stuttered_words",
    "repeated_words",
    "symbols",
    "words_with_digits",
    "stops",
)

_PROSE_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _PROSE_PUNCTUATION
)
# Added to each rate's denominator, so one unusual word does not get a short text rejected.
_SMOOTHING_WORDS = 20
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitening`` is its covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log-density plus the log-prior, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The fitted distributions for label 0 (``poor``) and label 1 (``good``)."""

    poor: Gaussian
    good: Gaussian


def text_statistics(text: Column | str = "text") -> Column:
    """Return an array column of the text's features, in ``STATISTICS`` order."""
    return apply_to_texts(_compute_statistics, text, "ARRAY<DOUBLE>")


def fit_quality(
    features: DataFrame, labels: DataFrame, pooling: float = 0.3, shrinkage: float = 0.1
) -> QualityModel:
    """Fit on ``features`` (``doc_id``, ``statistics``) and ``labels`` (``doc_id``, ``quality``).

    ``pooling`` weights the mean class covariance, and ``shrinkage`` weights the diagonal.
    Feature rows are not deduplicated. Documents with a missing or ambiguous label are ignored.
    """
    dim = len(STATISTICS)
    terms = [F.lit(1.0), *(F.col("statistics")[i] for i in range(dim))]
    upper = np.triu_indices(dim + 1)
    products = (F.sum(terms[i] * terms[j]) for i, j in zip(*upper, strict=True))
    samples = features.select("doc_id", "statistics").filter("statistics[0] > 0")
    by_label = samples.join(get_valid_labels(labels, "quality"), "doc_id").groupBy(
        "label"
    )
    moments = np.zeros((2, dim + 1, dim + 1))
    for label, values in by_label.agg(F.array(*products)).collect():
        moments[label][upper] = moments[label].T[upper] = values
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(Gaussian.of(np.zeros(dim), np.eye(dim), p) for p in priors)
        )
    moments = moments / counts[:, None, None]
    means = moments[:, 0, 1:]
    covariances = moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    pooled = (1 - pooling) * covariances + pooling * covariances.mean(axis=0)
    regularised = (1 - shrinkage) * pooled + (
        shrinkage * pooled + _MIN_VARIANCE
    ) * np.eye(dim)
    return QualityModel(*map(Gaussian.of, means, regularised, priors))


def quality_score(model: QualityModel, statistics: Column | str) -> Column:
    """Return the probability that a text with these statistics is of good quality."""

    def score(rows: pa.Array) -> pa.Array:
        features = rows.flatten().to_numpy().reshape(-1, len(STATISTICS))
        log_odds = model.good.log_density(features) - model.poor.log_density(features)
        return pa.array(
            np.where(features[:, 0] > 0, np.exp(-np.logaddexp(0, -log_odds)), 0.0)
        )

    return F.arrow_udf(score, "DOUBLE")(statistics)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    vocabulary = words.vocabulary
    counts = words.counts
    word_bytes, word_offsets = strings_to_buffers(vocabulary)

    def count_chars(chars: str) -> np.ndarray:
        return segment_sums(
            np.isin(np.arange(256), list(chars.encode()))[word_bytes], word_offsets
        )

    lengths = pc.utf8_length(vocabulary).to_numpy()
    doc_word_keys = parent_indices(words.offsets) * len(vocabulary) + words.codes
    size_features = [
        counts,
        words.total(lengths) / np.maximum(counts, 1),
        counts / (pc.count_substring(texts, "\n").to_numpy() + 1),
    ]
    count_features = [
        counts
        - words.total(pc.utf8_is_alpha(pc.utf8_trim(vocabulary, _PROSE_PUNCTUATION))),
        words.total(np.asarray(pc.utf8_is_upper(vocabulary)) & (lengths > 1)),
        counts - segment_sums(run_start_mask(doc_word_keys), words.offsets),
        counts - segment_sums(run_start_mask(np.sort(doc_word_keys)), words.offsets),
        words.total(count_chars(_SYMBOLS)),
        words.total(count_chars(string.digits) > 0),
        words.total(count_chars(".,")),
    ]
    rates = np.array(count_features) / (counts + _SMOOTHING_WORDS)
    features = np.concatenate([np.log1p(size_features), np.sqrt(rates)]).T
    return to_list_array(np.arange(len(texts) + 1) * len(STATISTICS), features.ravel())
