"""Distributed Katz backoff language model with sharded n-gram tables that stay on the cluster.

For a seen n-gram, a token's probability is the Good-Turing discounted count divided by the context
count. Otherwise it is the context's backoff weight times the token's probability at the next lower
order. The leftover unigram mass goes to the unknown word. N-grams are never pruned, strings are
matched exactly, and in every context the probabilities of all known tokens and the unknown word
sum to 1.

Each order has one sharded table (see ``ngrams``). Scoring routes each token to its n-gram's shard,
and only tokens that need to back off are shuffled to the next table. To mitigate skew, frequent
contexts are split across shards, and shards with a very frequent n-gram are replicated.

A null or empty text is treated as a single end token. Training counts every row, including
duplicates. Scoring aggregates rows by ``doc_id``, treating all null IDs as one document. A model
trained on an empty corpus scores everything 0.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.arrays import run_start_mask, to_list_array, splitmix64, segment_sums
from skyledger.llm.corpus import select_texts
from skyledger.llm.lookup import StringIndex, find_indices
from skyledger.llm.ngrams import (
    MAX_DISCOUNTED_COUNT,
    START,
    Grams,
    Shard,
    Sharding,
    context_weights,
    discount_counts,
    good_turing_counts,
    drop_first_token,
    drop_last_token,
)
from skyledger.llm.parcels import PARCEL_SCHEMA, Exchange, Rows, iter_row_batches
from skyledger.llm.tasks import text_chunks
from skyledger.operators.grouping import summarize
from skyledger.scratch import materialize, materialized, temporary_results
from skyledger.sources.files import Folder

# Fixed-point resolution for log probabilities, so that sums do not depend on row order.
_UNIT = 2.0**-34
_NULL_ID_SENTINEL = -(2**63)
_COUNTS_SCHEMA = f"{PARCEL_SCHEMA}, tokens LONG, size LONG, spectrum ARRAY<LONG>"
_SHARD_SCHEMA = """
    slot LONG, tokens LONG, grams BINARY, contexts BINARY,
    common ARRAY<STRUCT<gram STRING, count LONG>>,
    spread ARRAY<STRUCT<context STRING, total DOUBLE, freed DOUBLE, covered DOUBLE>>
"""
_SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
_SCORE_SCHEMA = (
    "doc_id LONG, n_tokens LONG, n_known LONG, base_score DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class NgramTableMetadata:
    """Metadata for one order's table, sent to all tasks. Its size scales only with shard count."""

    sharding: Sharding
    tokens: int
    size: int
    discounted: list[float]
    spread_weights: dict[str, list[float]]
    common: dict[str, int]
    replicas: list[int]

    def load(self, shard_data: pa.Table) -> Shard:
        return Shard.load(shard_data, self.discounted, self.spread_weights)

    @property
    def exchange(self) -> Exchange:
        return Exchange(self.sharding.shards * max(self.replicas))

    def request(self, ngrams: Grams, sender_ids: np.ndarray) -> pa.RecordBatch:
        """Build lookup requests that route each n-gram and sender ID to a replica of its shard."""
        shard_ids = self.sharding.shard_of(ngrams)
        replica_ids = (
            _non_negative_hashes(sender_ids)
            % np.array(self.replicas, np.int32)[shard_ids]
        )
        rows = Rows.of(ngrams.spelled(), sender_ids)
        return self.exchange.send(rows, replica_ids * self.sharding.shards + shard_ids)


@dataclass(frozen=True)
class KatzModel:
    """A model stored under ``path``, with table metadata ordered from unigrams upward."""

    path: str
    tables: list[NgramTableMetadata]


def fit_katz(
    docs: DataFrame, path: str, order: int = 2, shard_bytes: int = 8 << 20
) -> KatzModel:
    """Fit a model and save it to the new directory ``path``, with one shard per ``shard_bytes``."""
    spark = docs.sparkSession
    corpus = select_texts(docs).select("text")
    corpus_bytes = corpus.selectExpr(
        "coalesce(sum(octet_length(text) + 1), 0)"
    ).first()[0]
    num_shards = max(
        math.ceil(corpus_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    model = KatzModel(path, [])
    for ngram_order in range(1, order + 1):
        shards_per_context = {" ".join([START] * (ngram_order - 1)): num_shards}
        if model.tables:
            threshold = _skew_threshold(model.tables[-1].tokens, num_shards)
            frequent = model.tables[-1].common
            shards_per_context |= {
                ngram: min(math.ceil(n / threshold), num_shards)
                for ngram, n in frequent.items()
            }
        model.tables.append(
            _fit_table(
                corpus, Sharding(ngram_order, num_shards, shards_per_context), model
            )
        )
    Folder(spark, path).write_text("model.json", json.dumps(asdict(model)["tables"]))
    return model


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    """Load a model saved by ``fit_katz``."""
    tables = json.loads(Folder(spark, path).read_text("model.json"))
    return KatzModel(
        path,
        [
            NgramTableMetadata(**t | {"sharding": Sharding(**t["sharding"])})
            for t in tables
        ],
    )


@materialized
def score_texts(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each ``doc_id``.

    ``score`` is the log10 probability of the text, and ``base_score`` is a baseline from a unigram
    model with add-one smoothing. Both treat all unknown words as the same token, so interpret a
    score together with the number of known tokens.
    """
    top_table = model.tables[-1]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            ngrams, token_counts = Grams.in_texts(
                chunk["text"], top_table.sharding.order
            )
            yield top_table.request(
                ngrams,
                np.repeat(chunk["doc_id"].fill_null(_NULL_ID_SENTINEL), token_counts),
            )

    partial_scores = _score_with_backoff(
        model,
        len(model.tables),
        select_texts(docs).mapInArrow(build_requests, PARCEL_SCHEMA),
    )
    totals = (
        Exchange(top_table.sharding.shards)
        .deliver(partial_scores)
        .applyInArrow(_sum_scores, _SCORE_SCHEMA)
    )
    return totals.withColumn("doc_id", F.nullif("doc_id", F.lit(_NULL_ID_SENTINEL)))


def _sum_scores(parcels: pa.Table) -> pa.Table:
    *ids_and_counts, base_scores, scores = np.hstack(
        [_sum_by_document(r.numbers) for r in iter_row_batches(parcels["parcel"])]
    )
    partial_scores = pa.table(
        [*ids_and_counts, base_scores * _UNIT, scores * _UNIT], _SCORE_COLUMNS
    )
    totals = partial_scores.group_by("doc_id").aggregate(
        [(name, "sum") for name in _SCORE_COLUMNS[1:]]
    )
    return totals.rename_columns(_SCORE_COLUMNS)


def _score_with_backoff(model: KatzModel, order: int, requests: DataFrame) -> DataFrame:
    """Score n-grams of this order with backoff, returning serialized partial sums per document."""
    unigrams = model.tables[0]
    table = model.tables[order - 1]
    lower_table = model.tables[order - 2] if order > 1 else None

    def quantize_log10(probabilities: np.ndarray) -> np.ndarray:
        return np.rint(np.log10(probabilities) / _UNIT).astype(np.int64)

    def score_shard(parcels: pa.Table, shard_data: pa.Table) -> pa.Table:
        shard = table.load(shard_data)
        partial_sums = [np.zeros((len(_SCORE_COLUMNS), 0), np.int64)]
        backoff_requests = []
        # The appended entries are for unseen n-grams (index -1), which only the unigram table resolves.
        log_probs = np.append(quantize_log10(shard.probabilities), 0)
        base_log_probs = quantize_log10(
            np.append(shard.token_counts + 1, 1) / (unigrams.tokens + unigrams.size + 1)
        )
        for rows in iter_row_batches(parcels["parcel"]):
            indices, (doc_ids,) = shard.grams.places_of(rows.keys), rows.numbers
            is_seen, scores = indices >= 0, log_probs[indices]
            unseen_ngrams = rows.keys.filter(~is_seen)
            scores[~is_seen] = quantize_log10(
                shard.backoff_of(drop_last_token(unseen_ngrams))
            )
            is_resolved = is_seen | (lower_table is None)
            partial_sums.append(
                _sum_by_document(
                    [
                        doc_ids,
                        is_resolved,
                        is_seen,
                        base_log_probs[indices] * is_resolved,
                        scores,
                    ]
                )
            )
            if lower_table:
                suffixes = Grams.parse(drop_first_token(unseen_ngrams), order - 1)
                backoff_requests.append(
                    lower_table.request(suffixes, doc_ids[~is_seen])
                )
        totals = _sum_by_document(np.hstack(partial_sums))
        num_shards = table.sharding.shards
        score_batch = Exchange(num_shards).send(
            Rows.of(None, *totals), _non_negative_hashes(totals[0]) % num_shards
        )
        output = pa.Table.from_batches([score_batch, *backoff_requests])
        return output.append_column(
            "done", pa.array(np.arange(len(output)) < len(score_batch))
        )

    cogrouped = table.exchange.deliver(requests).cogroup(
        _load_replicated_shards(requests.sparkSession, model, order)
    )
    results = materialize(
        cogrouped.applyInArrow(score_shard, f"{PARCEL_SCHEMA}, done BOOLEAN")
    )
    if lower_table is None:
        return results
    return results.filter("done").union(
        _score_with_backoff(model, order - 1, results.filter("NOT done"))
    )


@temporary_results()
def _fit_table(
    corpus: DataFrame, sharding: Sharding, model: KatzModel
) -> NgramTableMetadata:
    """Fit and write the next order's table, given a ``model`` containing all lower orders."""
    spark = corpus.sparkSession
    path = f"{model.path}/order={sharding.order}"
    counts_df = materialize(_count_ngrams(corpus, sharding))
    spectrum_exprs = (
        f"sum(spectrum[{count}])" for count in range(MAX_DISCOUNTED_COUNT + 2)
    )
    global_totals = counts_df.selectExpr(
        "sum(tokens)", "sum(size)", *spectrum_exprs
    ).first()
    num_tokens, num_ngrams, *spectrum = (total or 0 for total in global_totals)
    discounted_counts = good_turing_counts(spectrum)
    skew_threshold = _skew_threshold(num_tokens, sharding.shards)

    def build_shard(counts: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_shard(
            counts, responses, sharding, discounted_counts, skew_threshold
        )

    cogrouped = counts_df.groupBy("slot").cogroup(
        _lookup_lower_order_ngrams(counts_df, model)
    )
    cogrouped.applyInArrow(build_shard, _SHARD_SCHEMA).write.parquet(
        path, compression="none"
    )
    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    aggregations = {name: f"sum({name})" for name in ("total", "freed", "covered")}
    skewed_contexts = summarize(
        shards_df.selectExpr("inline(spread)"), ["context"], **aggregations
    ).collect()
    weights = {
        context: context_weights(*stats).tolist() for context, *stats in skewed_contexts
    }
    frequent = dict(shards_df.selectExpr("inline(common)").collect())
    replicas_by_shard = dict(
        shards_df.select("slot", _replica_count(num_tokens, sharding.shards)).collect()
    )
    replicas = [
        replicas_by_shard.get(shard_id, 1) for shard_id in range(sharding.shards)
    ]
    return NgramTableMetadata(
        sharding, num_tokens, num_ngrams, discounted_counts, weights, frequent, replicas
    )


def _count_ngrams(corpus: DataFrame, sharding: Sharding) -> DataFrame:
    """Return one row per shard with its serialized n-gram counts and summary statistics."""
    exchange = Exchange(sharding.shards)

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            ngrams, counts = Grams.in_texts(chunk["text"], sharding.order)[0].counted()
            yield exchange.send(
                Rows.of(ngrams.spelled(), counts), sharding.shard_of(ngrams)
            )

    def merge_counts(parcels: pa.Table) -> pa.Table:
        rows = Rows.unpack(parcels["parcel"])
        distinct_ngrams, codes = StringIndex(rows.keys).distinct()
        counts = np.bincount(codes, rows.numbers[0]).astype(np.int64)
        low_counts = counts[counts <= MAX_DISCOUNTED_COUNT + 1]
        shard = {
            "slot": parcels["slot"][:1],
            "parcel": [Rows.of(distinct_ngrams, counts).pack()],
            "tokens": [counts.sum()],
            "size": [len(counts)],
            "spectrum": [np.bincount(low_counts, minlength=MAX_DISCOUNTED_COUNT + 2)],
        }
        return pa.table(shard)

    return exchange.deliver(
        corpus.mapInArrow(count_chunks, PARCEL_SCHEMA)
    ).applyInArrow(merge_counts, _COUNTS_SCHEMA)


def _lookup_lower_order_ngrams(counts_df: DataFrame, model: KatzModel) -> GroupedData:
    """Look up each (n-1)-gram suffix's probability and token count, grouped by requesting shard."""
    spark = counts_df.sparkSession
    if not model.tables:
        return spark.range(0).selectExpr("id AS slot").groupBy("slot")
    lower_table = model.tables[-1]
    order = len(model.tables)
    response_exchange = Exchange(lower_table.sharding.shards)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slot, payload in zip(
                batch["slot"].to_pylist(), batch["parcel"], strict=True
            ):
                suffixes, _ = StringIndex(
                    drop_first_token(Rows.unpack([payload]).keys)
                ).distinct()
                yield lower_table.request(
                    Grams.parse(suffixes, order), np.full(len(suffixes), slot)
                )

    def build_responses(parcels: pa.Table, shard_data: pa.Table) -> pa.Table:
        shard = lower_table.load(shard_data)
        rows = Rows.unpack(parcels["parcel"]) if len(parcels) else Rows.of(None, [])
        indices = shard.grams.places_of(rows.keys)
        values = (
            shard.probabilities[indices].view(np.int64),
            shard.token_counts[indices],
        )
        return pa.table(
            response_exchange.send(Rows.of(rows.keys, *values), rows.numbers[0])
        )

    requests = lower_table.exchange.deliver(
        counts_df.select("slot", "parcel").mapInArrow(build_requests, PARCEL_SCHEMA)
    )
    cogrouped = requests.cogroup(_load_replicated_shards(spark, model, order))
    return response_exchange.deliver(
        materialize(cogrouped.applyInArrow(build_responses, PARCEL_SCHEMA))
    )


def _build_shard(
    shard_counts: pa.Table,
    responses: pa.Table,
    sharding: Sharding,
    discounted_counts: list[float],
    skew_threshold: float,
) -> pa.Table:
    rows = Rows.unpack(shard_counts["parcel"])
    contexts, codes = StringIndex(drop_last_token(rows.keys)).distinct()
    # Sorting codes packed with their indices is much faster than a stable argsort.
    sorted_keys = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    context_ids = sorted_keys >> 32
    sort_indices = sorted_keys & 0xFFFFFFFF
    ngrams = rows.keys.take(sort_indices)
    counts = rows.numbers[0][sort_indices]
    lower_order_probs = np.zeros(len(counts))
    token_counts = counts
    if sharding.order > 1:
        suffix_rows = Rows.unpack(responses["parcel"])
        indices = StringIndex(suffix_rows.keys).places_of(drop_first_token(ngrams))
        lower_order_probs = suffix_rows.numbers[0].view(np.float64)[indices]
        token_counts = suffix_rows.numbers[1][indices]
    discounts = counts - discount_counts(counts, discounted_counts)
    ngram_stats = {"total": counts, "freed": discounts, "covered": lower_order_probs}
    context_totals = {
        name: np.bincount(context_ids, values) for name, values in ngram_stats.items()
    }
    weights = context_weights(**context_totals).view(np.int64)
    is_skewed = find_indices(sharding.spread_contexts(), contexts) >= 0
    shard = {
        "slot": shard_counts["slot"],
        "tokens": shard_counts["tokens"],
        "grams": [Rows.of(ngrams, counts, token_counts, context_ids).pack()],
        "contexts": [Rows.of(contexts, *weights).pack()],
        "common": _to_singleton_list(
            {"gram": ngrams, "count": counts}, counts > skew_threshold
        ),
        "spread": _to_singleton_list(
            {"context": contexts, **context_totals}, is_skewed
        ),
    }
    return pa.table(shard)


def _load_replicated_shards(
    spark: SparkSession, model: KatzModel, order: int
) -> GroupedData:
    """Read a table's shards, explode them into one slot per replica, and group by slot."""
    table = model.tables[order - 1]
    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{model.path}/order={order}")
    num_shards = table.sharding.shards
    last_slot = (
        F.col("slot") + (_replica_count(table.tokens, num_shards) - 1) * num_shards
    )
    slots = F.explode(F.sequence("slot", last_slot, F.lit(num_shards)))
    return shards_df.select(slots.alias("slot"), "grams", "contexts").groupBy("slot")


def _replica_count(num_tokens: int, num_shards: int) -> Column:
    """Return the replica count that caps each replica at twice the mean tokens per shard."""
    return F.ceil(F.col("tokens") / (2 * max(num_tokens, 1) / num_shards))


def _skew_threshold(num_tokens: int, num_shards: int) -> float:
    """Return the count above which a context is split. Fewer than eight per shard can exceed it."""
    return num_tokens / num_shards / 8


def _sum_by_document(columns) -> np.ndarray:
    """Group by the document IDs in the first column and sum the remaining columns."""
    sort_indices = np.argsort(columns[0], kind="stable")
    doc_ids = columns[0][sort_indices]
    offsets = np.append(np.flatnonzero(run_start_mask(doc_ids)), len(sort_indices))
    return np.array(
        [
            doc_ids[offsets[:-1]],
            *(segment_sums(column[sort_indices], offsets) for column in columns[1:]),
        ]
    )


def _non_negative_hashes(values: np.ndarray) -> np.ndarray:
    """Return non-negative hashes that partition evenly regardless of patterns in the input."""
    return (splitmix64(values.astype(np.uint64)) >> 33).astype(np.int32)


def _to_singleton_list(columns: dict, mask: np.ndarray) -> pa.ListArray:
    rows = pa.record_batch(columns).filter(mask)
    return to_list_array([0, len(rows)], rows.to_struct_array())
