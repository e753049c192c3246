"""Exact substring deduplication of a corpus using a partitioned suffix array.

Texts are treated as UTF-8 bytes, and a repeat never crosses a document boundary. Suffixes with a
common prefix of ``min_bytes`` have the same anchor (a minimizer, see ``segments``), so the suffix
array can be partitioned by anchor without splitting any relevant interval. Only hashes are shuffled
to find the anchors that occur more than once. Each distinct segment with such an anchor is then
sent once to its partition, which ``suffix_array`` scans.

A skewed anchor with more than ``part_segments`` distinct segments, such as one at the edge of a
passage shared by millions of documents, is split recursively: its segments are re-segmented with
longer anchors, up to the full window length.

Null and empty texts, and those shorter than ``min_bytes``, have no repeats. Every row is included,
with or without a ``doc_id``, so the text of a duplicate row is a repeat. Offsets are zero-based
byte offsets.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import strings_to_buffers, run_start_mask, slice_by_size
from skyledger.llm.corpus import row_key, text_or_empty
from skyledger.llm.segments import SEGMENT_SCHEMA, split_into_segments
from skyledger.llm.suffix_array import Repeats, find_maximal_repeats
from skyledger.llm.tasks import text_chunks
from skyledger.operators.grouping import summarize
from skyledger.scratch import materialize, materialized

MIN_BYTES = 200
SEGMENTS_PER_PARTITION = 1000

_SPLIT_FACTOR = 12
_MATCH_SCHEMA = "digest BINARY, offset LONG, length LONG, repeat BINARY"

# Maps repeats and their underlying byte buffer to start offsets, lengths and repeat ids.
ReportFn = Callable[[Repeats, np.ndarray], tuple[np.ndarray, np.ndarray, pa.Array]]


@materialized
def repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    part_segments: int = SEGMENTS_PER_PARTITION,
) -> DataFrame:
    """Return the ``group``, ``doc_id``, ``start`` and ``end`` of every occurrence of a repeat.

    Each suffix array partition sees a fragment of a long repeat. Fragments with the same
    occurrences are merged, so a group is a maximal repeat, except that it is split inside a long
    passage with additional occurrences, and may be split in periodic text or every 32 KiB of a
    document.
    """
    matches = _RepeatFinder(
        min_bytes, part_segments, _report_all_occurrences
    ).in_documents(docs)
    origins = summarize(matches, ["repeat"], origin="min(struct(key, start)).start")
    aligned = materialize(
        matches.join(materialize(origins), "repeat").selectExpr(
            "*", "start - origin AS shift"
        )
    ).distinct()
    layouts = summarize(aligned, ["repeat"], layout="bit_xor(xxhash64(key, shift))")
    merged = _merge_spans(
        aligned.join(materialize(layouts), "repeat"), ["key", "layout", "shift"]
    )
    return merged.join(docs.select(row_key().alias("key"), "doc_id"), "key").selectExpr(
        "hex(layout) || ':' || (start - shift) AS group", "doc_id", "start", "end"
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    part_segments: int = SEGMENTS_PER_PARTITION,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` and remaining bytes (``kept``).

    All occurrences are removed, including the first. Spans have a ``start`` and ``end``, are
    sorted, and are neither overlapping nor adjacent.
    """
    annotated = _with_spans(docs.select("doc_id", "text"), min_bytes, part_segments)
    text = text_or_empty("row.text").cast("binary")
    return annotated.select(
        "row.doc_id",
        F.length(text).cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(text, bytes).alias("kept"),
    )


def drop_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove repeats from ``text``, preserving all other columns.

    A multi-byte character that partly overlaps a repeat is removed entirely. Documents reduced to
    whitespace are dropped.
    """
    deduplicated = _remove_spans(
        F.col("row.text").cast("binary"),
        lambda fragment: fragment.decode(errors="ignore").encode(),
    )
    return (
        _with_spans(docs, min_bytes, SEGMENTS_PER_PARTITION)
        .select(
            "spans",
            F.col("row").withField("text", deduplicated.cast("string")).alias("row"),
        )
        .filter((F.size("spans") == 0) | F.col("row.text").rlike(r"\S"))
        .select("row.*")
    )


def _with_spans(docs: DataFrame, min_bytes: int, part_segments: int) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its repeated ``spans``."""
    matches = _RepeatFinder(
        min_bytes, part_segments, _report_covered_spans
    ).in_documents(docs)
    spans = summarize(
        _merge_spans(matches, ["key"]),
        ["key"],
        spans="sort_array(collect_list(struct(start, end)))",
    )
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return rows.join(spans, "key", "left").selectExpr(
        "row", "coalesce(spans, array()) AS spans"
    )


def _merge_spans(matches: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent spans with the same ``keys`` into one ``start`` and ``end``."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        matches.selectExpr(*keys, "start", "start + length AS end")
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
    )
    return summarize(runs, [*keys, "run"], start="min(start)", end="max(end)")


def _remove_spans(text: Column, clean_fn: Callable[[bytes], bytes]) -> Column:
    """Remove ``spans`` and clean each remaining fragment. Texts without spans stay in the JVM."""

    def strip_row(data: bytes | None, spans: list[dict]) -> bytes | None:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            None,
        ]
        gaps = zip(bounds[::2], bounds[1::2], strict=True)
        return data and b"".join(clean_fn(data[start:end]) for start, end in gaps)

    def strip_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(strip_row, texts.to_pylist(), spans.to_pylist()), pa.binary()
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in a later filter.
    strip_udf = F.arrow_udf(strip_batch, "BINARY").asNondeterministic()
    return F.coalesce(strip_udf(F.when(F.size("spans") > 0, text), "spans"), text)


@dataclass(frozen=True)
class _RepeatFinder:
    window: int
    part_segments: int
    report: ReportFn

    def in_documents(self, docs: DataFrame) -> DataFrame:
        """Return the matches from ``report`` as row ``key``, ``start``, ``length``, ``repeat``."""
        if self.window < 1:
            raise ValueError("a repeat has at least one byte")
        strings = docs.filter(F.octet_length("text") >= self.window).select(
            row_key().alias("key"), "text", F.lit(1).cast("long").alias("copies")
        )
        return self._in_strings(strings, choices=max(2 * self.window // 3, 1))

    @materialized
    def _in_strings(self, strings: DataFrame, choices: int) -> DataFrame:
        window, report = self.window, self.report
        occurrences = _find_shared_anchor_segments(strings, window, choices)
        segments = materialize(_deduplicate_segments(occurrences, strings))
        # When choices is 1, the anchor covers the whole window and cannot be split further.
        is_skewed = f"{choices} > 1 AND count(*) > {self.part_segments}"
        skewed = materialize(
            summarize(segments, ["anchor"], crowded=is_skewed).filter("crowded")
        )
        matches = materialize(
            segments.join(skewed, "anchor", "left_anti")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(lambda batches: _scan(batches, window, report), _MATCH_SCHEMA)
        )
        if skewed.count():
            to_split = segments.join(skewed, "anchor", "left_semi").withColumnRenamed(
                "digest", "key"
            )
            matches = matches.union(
                self._in_strings(to_split, max(choices // _SPLIT_FACTOR, 1))
            )
        return (
            occurrences.drop("length")
            .join(matches, "digest")
            .selectExpr("key", "start + offset AS start", "length", "repeat")
        )


@materialized
def _find_shared_anchor_segments(
    strings: DataFrame, window: int, choices: int
) -> DataFrame:
    """Return the locations of segments whose anchor occurs more than once."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            split_into_segments(chunk, window, choices)
            for chunk in text_chunks(batches)
        )

    occurrences = materialize(strings.mapInArrow(segment_batches, SEGMENT_SCHEMA))
    shared_anchors = summarize(occurrences, ["anchor"], uses="sum(uses)").filter(
        "uses > 1"
    )
    return occurrences.drop("uses").join(
        materialize(shared_anchors), "anchor", "left_semi"
    )


def _deduplicate_segments(occurrences: DataFrame, strings: DataFrame) -> DataFrame:
    """Return one row per distinct segment: ``anchor``, ``digest``, ``copies`` and ``text``."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            data, offsets = strings_to_buffers(chunk["text"])
            segments = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
            starts = (
                np.repeat(offsets[:-1], chunk["wanted"].value_lengths())
                + segments["start"]
            )
            raw, spans = data.tobytes(), np.column_stack(
                [starts, starts + segments["length"]]
            )
            substrings = pa.array(
                [raw[start:end] for start, end in spans.tolist()], pa.binary()
            )
            yield segments.select(["anchor", "digest", "copies"]).append_column(
                "text", substrings
            )

    distinct = summarize(
        occurrences,
        ["digest", "anchor", "length"],
        copies="sum(copies)",
        source="min(struct(key, start))",
    )
    segments_expr = "collect_list(struct(anchor, digest, copies, source.start, length))"
    sources = summarize(distinct, ["source.key AS key"], wanted=segments_expr)
    texts = strings.select("key", "text").join(sources, "key").dropDuplicates(["key"])
    return texts.mapInArrow(
        extract_segments, "anchor LONG, digest BINARY, copies LONG, text BINARY"
    )


def _scan(
    batches: Iterator[pa.RecordBatch], window: int, report: ReportFn
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_anchor(batches):
        data, offsets = strings_to_buffers(batch["text"])
        repeats = find_maximal_repeats(
            data, offsets, batch["copies"].to_numpy() > 1, window
        )
        starts, lengths, repeat_ids = report(repeats, data)
        row_ids = np.searchsorted(offsets, starts, "right") - 1
        columns = [
            batch["digest"].take(row_ids),
            starts - offsets[row_ids],
            lengths,
            repeat_ids,
        ]
        yield pa.record_batch(columns, names=["digest", "offset", "length", "repeat"])


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by anchor into small batches, keeping each anchor in one batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = np.append(
            np.flatnonzero(run_start_mask(rows["anchor"].to_numpy())), len(rows)
        )
        slices = slice_by_size(np.diff(bounds), SEGMENTS_PER_PARTITION // 2)
        sub_batches = [rows[bounds[s.start] : bounds[s.stop]] for s in slices]
        yield from sub_batches[:-1]
        pending = sub_batches[-1:]
    yield from pending


def _report_covered_spans(
    repeats: Repeats, _: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    starts, lengths = repeats.covered()
    return starts, lengths, pa.nulls(len(starts), pa.binary())


def _report_all_occurrences(
    repeats: Repeats, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    spans = zip(repeats.suffixes[repeats.firsts], repeats.lengths, strict=True)
    digests = [
        xxhash.xxh3_128_digest(data[start : start + length]) for start, length in spans
    ]
    indices, starts = repeats.occurrences()
    return (
        starts,
        repeats.lengths[indices],
        pa.array(digests, pa.binary()).take(indices),
    )
