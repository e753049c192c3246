import corpus_pipeline
from skyledger.llm import bpe
from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
)
from tests.support import collect_sorted_tuples


def write_tables(directory, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, frame, documents, tmp_path
):
    passage = generate_text(70, 31)
    benchmark_text = generate_text(20, 32)
    clean_rows = [
        (doc_id, generate_text(20 * (doc_id - 97), doc_id))
        for doc_id in range(100, 130)
    ]
    # Synthetic spam.
    spam_rows = [
        (doc_id, "BUY!! NOW$$ " * (doc_id - 190)) for doc_id in range(200, 210)
    ]
    injected_rows = [
        (300, clean_rows[20][1]),
        (301, replace_random_words(clean_rows[21][1], 2, 1).replace(". ", ".\n", 15)),
        (302, f"{generate_text(100, 33)}a{passage}a"),
        (303, f"o{passage}o{generate_text(100, 34)}"),
        (304, f"{generate_text(100, 35)} {benchmark_text} {generate_text(100, 36)}"),
    ]
    labels = [
        (doc_id, int(doc_id < 200), 0)
        for doc_id, _ in [*clean_rows[:20], *spam_rows[:6]]
    ]
    input_dir = write_tables(
        tmp_path,
        documents=documents([*EDGE_CASE_ROWS, *clean_rows, *spam_rows, *injected_rows]),
        labels=frame(labels, LABELS_SCHEMA),
        benchmark=frame([(1, benchmark_text)], BENCHMARK_SCHEMA),
    )
    actual = collect_sorted_tuples(
        corpus_pipeline.run(spark, input_dir).select("doc_id", "ids")
    )
    deduplicated_rows = [
        (302, f"{generate_text(100, 33)}aa"),
        (303, f"oo{generate_text(100, 34)}"),
    ]
    expected = collect_sorted_tuples(
        bpe.encode(documents([*clean_rows, *deduplicated_rows]))
    )
    assert [row for row in actual if (row[0] or 0) >= 100] == expected
    doc_ids = [doc_id for doc_id, _ in actual]
    assert [doc_ids.count(doc_id) for doc_id in (1, 2, 3, 9, 10, None)] == [
        0,
        0,
        0,
        1,
        2,
        1,
    ]


def test_stages_preserve_schema_on_empty_input(spark, frame, documents, tmp_path):
    empty_df = documents([])
    tables = {
        "labels": frame([], LABELS_SCHEMA),
        "benchmark": frame([], BENCHMARK_SCHEMA),
    }
    input_dir = write_tables(tmp_path, documents=empty_df, **tables)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, empty_df, input_dir)
        assert (result_df.dtypes, result_df.collect()) == (empty_df.dtypes, [])
