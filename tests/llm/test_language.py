import numpy as np
import pyarrow as pa

from skyledger.llm.language import LanguageFilters, fit_languages, identify_languages
from skyledger.llm.queries import document_languages
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows, collect_sorted_tuples

LABELLED_SCHEMA = "text STRING, lang STRING"


def test_predicts_language_of_held_out_documents(spark, data_dir, corpus):
    predictions_pdf = (
        document_languages(spark, data_dir).toPandas().join(corpus, "doc_id")
    )
    assert (
        len(predictions_pdf) == len(corpus)
        and predictions_pdf.score.between(0, 1).all()
    )
    assert (predictions_pdf.lang == predictions_pdf.lang_pred)[
        predictions_pdf.held_out
    ].mean() > 0.98


def test_language_is_undetermined_only_for_text_without_letters(frame, odd_docs):
    filters = fit_languages(
        frame(
            [(generate_text(300, 9), "xx"), (None, "yy"), ("abc", None)],
            LABELLED_SCHEMA,
        )
    )
    expected = [
        (i, "xx" if any(map(str.isalpha, text or "")) else "und")
        for i, text in EDGE_CASE_ROWS
    ]
    predictions_df = identify_languages(odd_docs, filters)
    assert_rows(predictions_df.drop("score"), expected)
    assert predictions_df.where("lang_pred = 'und' AND score != 0").isEmpty()


def test_supports_more_than_eight_languages_and_breaks_ties(frame, documents):
    texts = [chr(0x430 + i) * 5 for i in range(20)]
    train_rows = [(text, f"l{i:02}") for i, text in enumerate(texts)]
    filters = fit_languages(frame([*train_rows, (texts[3], "twin")], LABELLED_SCHEMA))
    predictions_df = identify_languages(documents(enumerate(texts)), filters)
    assert_rows(predictions_df, [(i, f"l{i:02}", 1.0) for i in range(20)])


def test_corrects_for_false_positives_in_saturated_filter(frame):
    filters = fit_languages(
        frame([(generate_text(400, 1), "big"), ("qx wy", "small")], LABELLED_SCHEMA), 10
    )
    text = pa.array(["qx wy qx hjb cgh bcj ghb"])
    uncorrected = LanguageFilters(filters.languages, filters.planes, np.zeros(2))
    assert uncorrected.identify(text)[0]["lang_pred"].as_py() == "big"
    assert filters.identify(text)[0]["lang_pred"].as_py() == "small"


def test_fit_and_identify_handle_empty_input(documents):
    filters = fit_languages(documents([]))
    assert collect_sorted_tuples(
        identify_languages(documents([(1, "abc")]), filters)
    ) == [(1, "und", 0.0)]
    assert identify_languages(documents([]), filters).collect() == []
