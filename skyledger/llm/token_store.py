"""Store a tokenized corpus as a single Re-Pair-compressed token id stream with random access.

``<path>/shards`` is a Parquet table with one row per shard of consecutive whole documents. Each
shard stores their ``doc_ids`` and ``sizes``, and its token ids as ``grammars`` (see
``re_pair.Grammar``), one per ``MAX_IDS_PER_BLOCK`` ids. Each task writes one partition (``part``)
of the stream, and ``offset`` is the shard's position within that partition. ``<path>/parts`` is
written last and records the start position of each partition.

Documents are sorted by ``doc_id`` (nulls first), then by text. Every row is stored, including
duplicates, and a null or empty text is stored as just the end-of-document id.
"""

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import accumulate, batched, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.arrays import to_list_array, sizes_to_offsets
from skyledger.llm.bpe import read_tokenizer
from skyledger.llm.corpus import select_texts
from skyledger.llm.re_pair import MAX_IDS_PER_BLOCK, Grammar, compress
from skyledger.llm.tasks import broadcast_model, text_chunks
from skyledger.llm.word_cache import WordCache
from skyledger.sources.literals import literal_rows

_SHARD_SCHEMA = "offset LONG, n_tokens LONG, doc_ids ARRAY<LONG>, sizes ARRAY<LONG>, grammars ARRAY<BINARY>"
_PART_SCHEMA = "part INT, part_start LONG"
_WORDS_PER_STRING = 50
# Shard rows are large, so Parquet must check the row group size after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_ids: int = MAX_IDS_PER_BLOCK,
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them to the new directory ``path``.

    A shard holds up to ``shard_ids`` token ids, or a single longer document. Sorting the texts
    takes one shuffle, and one token count per partition is collected to the driver.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_model(
        spark, _CachingTokenizer(read_tokenizer(tokenizer_path))
    )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoded = (
            pa.table(
                [chunk["doc_id"], tokenizer.value.encode(chunk["text"])],
                ["doc_id", "ids"],
            )
            for chunk in text_chunks(batches)
        )
        offset = 0
        for documents in _group_into_shards(encoded, shard_ids):
            shard = _compress_shard(documents, end_id, offset)
            offset += shard["n_tokens"][0].as_py()
            yield shard

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = sorted_docs.mapInArrow(compress_partition, _SHARD_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    shards.write.options(**_PARQUET_OPTIONS).parquet(
        f"{path}/shards", compression="zstd"
    )
    part_sizes = sorted(
        spark.read.parquet(f"{path}/shards").groupBy("part").sum("n_tokens").collect()
    )
    part_starts = accumulate((size for _, size in part_sizes), initial=0)
    parts = zip((part for part, _ in part_sizes), part_starts, strict=False)
    literal_rows(spark, parts, _PART_SCHEMA).coalesce(1).write.parquet(f"{path}/parts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` position in the stream, and token ``ids``.

    ``ids`` includes the end-of-document id. It is a binary column of little-endian unsigned 32-bit
    integers, the format that training data loaders expect.
    """

    def decompress_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            blocks = [
                Grammar.from_bytes(block).extract() for block in shard["grammars"]
            ]
            offsets = sizes_to_offsets(shard["sizes"])
            documents = np.split(np.concatenate(blocks).astype("<u4"), offsets[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "ids": [ids.tobytes() for ids in documents],
                }
            )

    return _read_shards(spark, path).mapInArrow(
        decompress_shards, "doc_id LONG, start LONG, ids BINARY"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as rows with a ``start`` and an array of ``ids``.

    Only grammar rules that overlap the range are expanded.
    """

    def extract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            for block_index, block in enumerate(shard["grammars"]):
                block_start = shard["start"] + block_index * MAX_IDS_PER_BLOCK
                if len(
                    ids := Grammar.from_bytes(block).extract(
                        start - block_start, stop - block_start
                    )
                ):
                    yield pa.record_batch(
                        {"start": [max(start, block_start)], "ids": [ids]}
                    )

    overlaps_range = (F.col("start") < stop) & (
        F.col("start") + F.col("n_tokens") > start
    )
    return (
        _read_shards(spark, path)
        .filter(overlaps_range)
        .mapInArrow(extract_range, "start LONG, ids ARRAY<INT>")
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    parts = F.broadcast(spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts"))
    shards = spark.read.schema(f"{_SHARD_SCHEMA}, part INT").parquet(f"{path}/shards")
    return shards.join(parts, "part").withColumn(
        "start", F.col("part_start") + F.col("offset")
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _group_into_shards(
    tables: Iterable[pa.Table], max_tokens: int
) -> Iterator[pa.Table]:
    """Greedily pack consecutive documents into shards, counting end ids towards ``max_tokens``."""
    pending = None
    for table in tables:
        pending = table if pending is None else pa.concat_tables([pending, table])
        ends = np.cumsum(pending["ids"].combine_chunks().value_lengths().to_numpy() + 1)
        while len(ends) and ends[-1] > max_tokens:
            doc_count = max(np.searchsorted(ends, max_tokens, "right"), 1)
            yield pending[:doc_count]
            pending = pending[doc_count:]
            ends = ends[doc_count:] - ends[doc_count - 1]
    if pending:
        yield pending


def _compress_shard(documents: pa.Table, end_id: int, offset: int) -> pa.RecordBatch:
    encoded = documents["ids"].combine_chunks()
    sizes = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(sizes), end_id)
    blocks = (
        ids[start : start + MAX_IDS_PER_BLOCK]
        for start in range(0, len(ids), MAX_IDS_PER_BLOCK)
    )
    return pa.record_batch(
        {
            "offset": [offset],
            "n_tokens": [len(ids)],
            "doc_ids": to_list_array(
                [0, len(sizes)], documents["doc_id"].combine_chunks()
            ),
            "sizes": [sizes + 1],
            "grammars": [[compress(block).to_bytes() for block in blocks]],
        }
    )


class _CachingTokenizer:
    """A ``tokenizers`` tokenizer with a word cache, loaded lazily on each worker."""

    def __init__(self, definition: str):
        self._definition = definition
        self._cache = WordCache()

    def encode(self, chunk: pa.Array) -> pa.ListArray:
        return self._cache.encode(chunk, self._encode_together)

    def _encode_together(self, strings: list[str]) -> pa.ListArray:
        """Encode strings, joining alphabetic words and splitting their ids at end-of-word tokens."""
        is_word = np.fromiter(map(str.isalpha, strings), bool)
        word_batches = batched(filter(str.isalpha, strings), _WORDS_PER_STRING)
        ids = self._encode_each([" ".join(words) for words in word_batches]).flatten()
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != is_word.sum():
            return self._encode_each(strings)
        non_word_ids = self._encode_each(list(filterfalse(str.isalpha, strings)))
        words_first = pa.concat_arrays(
            [to_list_array(np.append(0, word_ends), ids), non_word_ids]
        )
        return words_first.take(np.argsort(np.argsort(~is_word, kind="stable")))

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            is_word_end[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        return is_word_end

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, but by default the library starts a thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, strings: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
