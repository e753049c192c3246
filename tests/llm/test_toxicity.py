"""Tests for toxicity scoring. The insults and threats are synthetic test data."""

import pyarrow as pa
import pytest

from skyledger.llm.queries import toxicity_scores
from skyledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from skyledger.llm.transducers import Acceptor, Transducer, compose
from tests.llm.samples import (
    LABELS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows

UNTRAINED_MODEL = ToxicityModel()


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an idiot.", 1),
        ("You are an IDIOT!", 4),
        ("Idiot that you are", 4),
        ("idiot moron", 2),
        ("Idiot. Moron", 2),
        ("You aren't an idiot.", 4 * 0.05),
        ("Not now, idiot", 1),
        ("It is not.\nIdiot", 1),
        ("She said you are an idiot.", 4 * 0.15),
        ('The word "idiot" is old.', 0.15),
        ('He said "hello" to that idiot', 1),
        ("a stupid mistake", 0.2),
        ("you are stupid", 0.8),
        ("I will kill you", 3),
        ("I would never kill you", 3 * 0.05),
        ("Kill the process, you see", 0.03),
        ("Have a nice day.", 0),
    ],
)
def test_clause_weight_depends_on_context(text, weight):
    [result] = UNTRAINED_MODEL.assess(pa.array([text])).to_pylist()
    assert result["weight"] == pytest.approx(weight)
    assert (result["score"] >= 0.5) == (weight >= 0.8)


def test_compose_feeds_first_transducer_output_to_second():
    optional_increment = Transducer(
        0, lambda state, digit: [(0, digit, 1.0), (0, digit + 1, 0.5)]
    )
    parity = Transducer(
        0, lambda state, digit: [((state + digit) % 2, digit, 1.0)], final=float
    )
    odd_sum_acceptor = Acceptor(compose(optional_increment, parity), [0, 1])
    assert [
        odd_sum_acceptor.total_weight(digits) for digits in ([], [1, 0], [1, 1])
    ] == [0, 1.25, 1]


def test_predicts_held_out_labels(spark, data_dir, corpus):
    scores_pdf = toxicity_scores(spark, data_dir).toPandas().join(corpus, "doc_id")
    eval_pdf = scores_pdf[scores_pdf.held_out & scores_pdf.toxic.notna()]
    recalls = (eval_pdf.predicted == eval_pdf.toxic).groupby(eval_pdf.toxic).mean()
    assert len(scores_pdf) == len(corpus) and recalls[0] > 0.95 and recalls[1] > 0.8


def test_learns_toxic_stem_without_overfitting_to_near_duplicates(frame, documents):
    toxic_texts = [
        f"{generate_text(30, seed)} grox{chr(97 + seed % 26)}" for seed in range(60)
    ]
    near_duplicates = [
        f"innocent {replace_random_words(generate_text(30, 99), 1, seed)} groxa"
        for seed in range(8)
    ]
    clean_texts = [generate_text(300, seed) for seed in range(100, 200)]
    texts = [*toxic_texts, *near_duplicates, *clean_texts, None]
    labels = [(doc_id, None, int(doc_id < 68)) for doc_id in range(len(texts))]
    model = fit_toxicity(documents(enumerate(texts)), frame(labels * 2, LABELS_SCHEMA))
    assert model.insults == ["grox*"]
    scores_df = score_toxicity(documents([(1, "Groxling!"), (2, "innocent")]), model)
    assert_rows(scores_df.selectExpr("doc_id", "score >= 0.5"), [(1, True), (2, False)])


def test_edge_cases_are_non_toxic_and_long_text_is_not_truncated(documents):
    scores_df = score_toxicity(
        documents([*EDGE_CASE_ROWS, (20, f"{LONG_TEXT}. Idiot")]), UNTRAINED_MODEL
    )
    assert_rows(
        scores_df.drop("score"),
        [*((doc_id, 0.0) for doc_id, _ in EDGE_CASE_ROWS), (20, 1.0)],
    )


def test_handles_unusable_training_data_and_empty_input(frame, documents, odd_docs):
    model = fit_toxicity(
        odd_docs, frame([(1, 1, 1), (2, 0, 0), (4, 1, None)], LABELS_SCHEMA)
    )
    assert (model.insults, tuple(model.coefficients)) == (
        [],
        UNTRAINED_MODEL.coefficients,
    )
    assert fit_toxicity(documents([]), frame([], LABELS_SCHEMA)) == model
    assert score_toxicity(documents([]), model).collect() == []
