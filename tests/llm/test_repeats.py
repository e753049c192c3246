import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.arrays import strings_to_buffers
from skyledger.llm.queries import removed_repeats
from skyledger.llm.repeats import drop_repeats, remove_repeats, repeat_groups
from skyledger.llm.suffix_array import find_maximal_repeats
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows, collect_sorted_tuples


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                repeat_mask[start : start + window] = True
        runs = re.finditer(b"\x01+", repeat_mask.tobytes())
        spans = [{"start": run.start(), "end": run.end()} for run in runs]
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, "u1")[~repeat_mask].tobytes(),
            )
        )
    return expected


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.text("ab\x00", min_size=3, max_size=25), min_size=1, max_size=5))
def test_finds_all_maximal_repeats_and_their_occurrences(strings):
    data, offsets = strings_to_buffers(pa.array(strings))
    occurrences_by_substring = defaultdict(list)
    for text, offset in zip(strings, offsets.tolist(), strict=False):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                context = (
                    text[start - 1 : start] or offset,
                    text[end : end + 1] or offset,
                )
                occurrences_by_substring[text[start:end]].append(
                    (offset + start, *context)
                )
    expected = [
        (len(substring), sorted(position for position, _, _ in occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if all(len(set(values)) > 1 for values in zip(*occurrences, strict=True))
    ]
    repeats = find_maximal_repeats(data, offsets, np.zeros(len(strings), bool), 3)
    repeat_ids, starts = repeats.occurrences()
    groups = [
        (length, sorted(starts[repeat_ids == i]))
        for i, length in enumerate(repeats.lengths)
    ]
    assert sorted(groups) == sorted(expected)


def test_corpus_repeat_removal_matches_brute_force(spark, data_dir, corpus):
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, num_bytes, spans, remaining in brute_force(
            list(corpus.text.items()), 200
        )
    ]
    assert_rows(removed_repeats(spark, data_dir), expected)


@pytest.mark.parametrize(("window", "part_segments"), [(200, 3), (17, 1000)])
def test_edge_cases_overlaps_and_skewed_anchors_match_brute_force(
    documents, window, part_segments
):
    passage = generate_text(70, 11)
    digits = "".join(map(str, range(1000)))
    texts = [
        *(
            f"{generate_text(40, seed)} {passage} {generate_text(40, -seed - 500)}"
            for seed in range(20, 60)
        ),
        *(replace_random_words(generate_text(300, 12), 3, seed) for seed in range(20)),
        *(f"{delimiter}{digits[:window]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{digits[1000 : 999 + window]}{delimiter}" for delimiter in "<>"),
        "b" * window,
        "c" * (window + 1),
        "start " + "ding dong " * 21 + "end",
        LONG_TEXT[31_500:32_600],
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    assert_rows(
        remove_repeats(documents(rows), window, part_segments),
        brute_force(rows, window),
    )


def test_repeat_groups_list_all_occurrences_of_each_full_passage(documents):
    digits = "".join(map(str, range(1000)))
    long_repeat = digits[:1500]
    short_repeat = digits[2000:2250]
    rows = [
        (1, f"a{long_repeat}b"),
        (2, f"cc{long_repeat}d{short_repeat}"),
        (3, f"{short_repeat}e{long_repeat}"),
        (4, f"f{short_repeat}g"),
    ]
    groups = defaultdict(set)
    for group_id, *occurrence in collect_sorted_tuples(repeat_groups(documents(rows))):
        groups[group_id].add(tuple(occurrence))
    assert sorted(map(sorted, groups.values())) == [
        [(1, 1, 1501), (2, 2, 1502), (3, 251, 1751)],
        [(2, 1503, 1753), (3, 0, 250), (4, 1, 251)],
    ]


def test_drop_repeats_respects_utf8_boundaries_and_removes_emptied_documents(documents):
    repeat = "0123456789"
    rows = [
        (1, f"aé{repeat}éb"),
        (2, f"cũ{repeat}èd"),
        (3, f" {repeat}\n"),
        (4, None),
        (5, " "),
    ]
    docs_df = documents(rows)
    deduplicated_df = drop_repeats(docs_df, len(repeat))
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "ab"), (2, "cd"), (4, None), (5, " ")],
    )


def test_empty_input_returns_no_rows(documents):
    assert remove_repeats(documents([])).collect() == []
