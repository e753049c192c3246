"""Helpers for vectorized text processing in Spark tasks, in chunks of a few megabytes."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.arrays import slice_by_size

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 4 << 20


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_bytes`` of ``text``, which must not be null."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"]), chunk_bytes):
            yield batch[row_slice]


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array], text_col: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to chunks of a text column in an Arrow UDF, treating nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        row_slices = slice_by_size(pc.binary_length(texts), CHUNK_BYTES)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in row_slices])

    return F.arrow_udf(apply, return_type)(text_col)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object once per Python worker, where it is cached across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Pickles the wrapped object with its class definitions, which a plain broadcast omits."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
