"""File stream sources, and helpers to run a streaming job to completion or continuously."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from skyledger.sources.files import Folder

# Session config, such as '90d': streams stop tracking and ignore files this much older than the
# newest. Effectively unlimited by default, since a batch may be written long before it lands.
MAX_FILE_AGE_CONF_KEY = "spark.skyledger.landing.maxFileAge"


def stream_new_files(
    spark: SparkSession,
    source_dir: str,
    schema: str | StructType,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under a directory, optionally limiting the bytes per micro-batch."""
    reader = _build_file_stream_reader(spark, source_dir).schema(schema)
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(source_dir)


def stream_new_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the ``path`` of each file under a directory without opening the files."""
    schema = "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
    return (
        _build_file_stream_reader(spark, source_dir)
        .format("binaryFile")
        .schema(schema)
        .load(source_dir)
        .select("path")
    )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_continuously(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str
) -> StreamingQuery:
    """Start polling for new files every ``interval``, such as '1 minute', until stopped."""
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=interval)
        .start()
    )


def _build_file_stream_reader(spark: SparkSession, source_dir: str) -> DataStreamReader:
    Folder(spark, source_dir).create()
    max_file_age = spark.conf.get(MAX_FILE_AGE_CONF_KEY, "36500d")
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge=max_file_age)
