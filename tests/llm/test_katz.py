import math
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from skyledger.llm.katz import fit_katz, load_katz, score_texts
from skyledger.llm.ngrams import Shard, good_turing_counts
from skyledger.llm.parcels import PARCEL_SCHEMA, Exchange, Rows
from skyledger.llm.queries import language_model_scores
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows, collect_sorted_tuples


class ReferenceKatzModel:
    """Single-machine reference implementation of the Katz backoff model."""

    def __init__(self, texts, order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for *context, token in self.grams(text):
                for start in range(order):
                    self.after[tuple(context[start:])][token] += 1
        count_histograms = [Counter() for _ in range(order)]
        for context, token_counts in self.after.items():
            count_histograms[len(context)].update(token_counts.values())
        self.discounted = [
            good_turing_counts(histogram) for histogram in count_histograms
        ]
        self.distribution = cache(self.distribution)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [
            *["start"] * (self.order - 1),
            *(text or "").encode().lower().split(),
            "end",
        ]
        return list(
            zip(*(tokens[offset:] for offset in range(self.order)), strict=False)
        )

    def distribution(self, context: tuple) -> tuple[dict, float]:
        counts = self.after.get(context, Counter())
        discounted_counts = self.discounted[len(context)]
        total = counts.total() + all(count > 5 for count in counts.values())
        seen_probs = {
            token: (discounted_counts[n] if n <= 5 else n) / total
            for token, n in counts.items()
        }
        lower_order_mass = (
            sum(self.chance(context[1:], token) for token in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def chance(self, context: tuple, token) -> float:
        seen_probs, backoff = self.distribution(context)
        return seen_probs.get(token) or backoff * (
            self.chance(context[1:], token) if context else 1
        )

    def figures(self, rows) -> list[tuple]:
        unigrams = self.after[()]
        ngrams_by_doc = defaultdict(list)
        for doc_id, text in rows:
            ngrams_by_doc[doc_id] += self.grams(text)
        smoothed_total = unigrams.total() + len(unigrams) + 1
        return [
            (
                doc_id,
                len(ngrams),
                sum(ngram[-1] in unigrams for ngram in ngrams),
                sum(
                    math.log10((unigrams[ngram[-1]] + 1) / smoothed_total)
                    for ngram in ngrams
                ),
                sum(math.log10(self.chance(ngram[:-1], ngram[-1])) for ngram in ngrams),
            )
            for doc_id, ngrams in ngrams_by_doc.items()
        ]


def test_good_turing_total_discount_equals_singleton_count():
    histogram = [0, 1000, 300, 140, 80, 50, 35]
    total_discount = sum(
        histogram[r] * (r - discounted)
        for r, discounted in enumerate(good_turing_counts(histogram))
    )
    assert total_discount == pytest.approx(1000)
    assert good_turing_counts(histogram)[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21))
    assert good_turing_counts([0] * 7) == [0, 0.5, 1.5, 2.5, 3.5, 4.5]


def test_corpus_scores_match_reference_and_beat_baseline(spark, data_dir, corpus):
    scores_df = language_model_scores(spark, data_dir)
    scores_pdf = scores_df.toPandas()
    model = ReferenceKatzModel(corpus.text[scores_pdf.doc_id[~scores_pdf.held_out]], 2)
    assert_rows(
        scores_df.drop("held_out", "train_tokens"),
        model.figures(corpus.text.items()),
        1e-8,
    )
    assert set(scores_pdf.train_tokens) == {model.after[()].total()}
    assert (scores_pdf.score - scores_pdf.base_score)[scores_pdf.held_out].sum() > 0


@pytest.mark.parametrize("order", [1, 3])
def test_edge_cases_and_skewed_ngrams_match_reference(
    spark, documents, tmp_path, order
):
    train_rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, "very common " * 400) for doc_id in range(100, 140)),
    ]
    model = fit_katz(documents(train_rows), str(tmp_path), order, shard_bytes=20_000)
    assert max(model.tables[-1].replicas) > 1
    rows = [
        *train_rows,
        (50, generate_text(500, 50)),
        (51, "very unheard common very very"),
    ]
    expected = ReferenceKatzModel([text for _, text in train_rows], order).figures(rows)
    assert_rows(
        score_texts(documents(rows), load_katz(spark, str(tmp_path))), expected, 1e-8
    )


def test_reference_probabilities_sum_to_one_per_context():
    model = ReferenceKatzModel([generate_text(2000, 1), "very common " * 50], 3)
    tokens = [*model.after[()], "unknown"]
    for context in [(b"very", b"common"), (b"new", b"ka"), *list(model.after)[:20]]:
        assert sum(model.chance(context, token) for token in tokens) == pytest.approx(1)


def test_fit_and_score_handle_empty_input(documents, tmp_path):
    model = fit_katz(documents([]), str(tmp_path))
    assert collect_sorted_tuples(score_texts(documents([(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(documents([]), model).collect() == []


def test_multi_stage_exchange_routes_each_row_to_its_slot(spark):
    exchange = Exchange(slots=23, fan_out=3)

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield exchange.send(Rows.of(batch["id"].cast(pa.string()), -ids), ids % 23)

    def unpack_group(group: pa.Table) -> pa.Table:
        rows = Rows.unpack(group["parcel"])
        slots = pa.repeat(group["slot"][0], len(rows.keys))
        return pa.table([slots, rows.keys, *rows.numbers], ["slot", "key", "number"])

    grouped = exchange.deliver(spark.range(500).mapInArrow(pack_batches, PARCEL_SCHEMA))
    result_df = grouped.applyInArrow(unpack_group, "slot LONG, key STRING, number LONG")
    assert_rows(result_df, [(i % 23, str(i), -i) for i in range(500)])


def test_lookup_does_not_rehash_entire_shard(monkeypatch):
    indices, ones = list(range(5000)), [1] * 5000
    weights = pa.array([i + 2.0 for i in indices]).view(pa.int64()).to_numpy()
    ngrams = Rows.of(pa.array([f"w{i} x" for i in indices]), ones, ones, indices)
    contexts = Rows.of(pa.array([f"w{i}" for i in indices]), weights, weights)
    shard_table = pa.table({"grams": [ngrams.pack()], "contexts": [contexts.pack()]})
    shard = Shard.load(shard_table, good_turing_counts([0] * 7), {})
    value_set_sizes = []
    original_index_in = pc.index_in

    def index_in_spy(values, value_set):
        value_set_sizes.append(len(value_set))
        return original_index_in(values, value_set)

    monkeypatch.setattr(pc, "index_in", index_in_spy)
    assert shard.backoff_of(pa.array(["w7", "unseen", "w4999"])).tolist() == [
        9,
        1,
        5001,
    ]
    assert sum(value_set_sizes) < 1000
