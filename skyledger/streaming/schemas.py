"""Landing schema inference from Parquet footers, with additive-only schema evolution."""

import re
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_FOOTER_THREADS = 16
_NANOSECOND_COLUMN = re.compile(
    r"^  \w+ int64 (.+) \(TIMESTAMP\(NANOS,(\w+)\)\)", re.MULTILINE
)


class DeliveryRejectedError(Exception):
    """Raised when a delivery has a corrupt file or an incompatible schema."""


@dataclass(frozen=True)
class DeliveryValidationResult:
    """The evolved schema, the accepted files by Parquet schema, and the rejected deliveries."""

    schema: StructType
    files: dict[str, list[str]]
    refused: dict[str, str]

    def read(self, spark: SparkSession) -> Iterator[DataFrame]:
        return (
            _read_parquet_files(spark, parquet_schema, paths)
            for parquet_schema, paths in self.files.items()
        )


def validate_deliveries(
    spark: SparkSession, deliveries: dict[str, list[str]], known: StructType
) -> DeliveryValidationResult:
    """Validate the files of new deliveries and add their new columns to the schema as nullable.

    A delivery with a corrupt file or a type conflict is rejected in full and does not affect the
    schema. Timestamps may use any time unit. This changes the session config, so the session must
    be dedicated to loading these files.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    paths = [path for files in deliveries.values() for path in files]
    with ThreadPoolExecutor(_FOOTER_THREADS) as pool:
        parquet_schemas = dict(
            zip(
                paths,
                pool.map(partial(_read_parquet_schema, spark), paths),
                strict=True,
            )
        )
    sample_paths = {
        parquet_schema: path for path, parquet_schema in parquet_schemas.items()
    }
    infer_schema = cache(
        lambda parquet_schema: _read_parquet_files(
            spark, parquet_schema, [sample_paths[parquet_schema]]
        ).schema
    )
    accepted, rejected = defaultdict(list), {}
    for name, files in sorted(deliveries.items()):
        try:
            if corrupt_files := [
                path.rpartition("/")[2]
                for path in files
                if parquet_schemas[path] is None
            ]:
                raise DeliveryRejectedError(
                    f"{', '.join(corrupt_files)} cannot be read as Parquet"
                )
            schemas = [
                infer_schema(parquet_schema)
                for parquet_schema in sorted({parquet_schemas[path] for path in files})
            ]
            known = widen(known, _merge_schemas(schemas))
        except DeliveryRejectedError as error:
            rejected[name] = str(error)
            continue
        for path in files:
            accepted[parquet_schemas[path]].append(path)
    return DeliveryValidationResult(known, accepted, rejected)


def widen(known: StructType, found: StructType) -> StructType:
    """Return ``known`` followed by the new columns in ``found``. Names are case-insensitive."""
    known_types = {field.name.lower(): field.dataType for field in known}
    new_fields = []
    for field in found.toNullable():
        expected_type = known_types.get(field.name.lower())
        if expected_type is None:
            new_fields.append(field)
        elif expected_type != field.dataType:
            found_type = field.dataType.simpleString()
            known_type = expected_type.simpleString()
            raise DeliveryRejectedError(
                f"{field.name} is {found_type} instead of {known_type}"
            )
    return StructType([*known, *new_fields])


def _merge_schemas(schemas: list[StructType]) -> StructType:
    try:
        return reduce(widen, schemas)
    except DeliveryRejectedError as conflict:
        raise DeliveryRejectedError(f"its files disagree: {conflict}") from conflict


def _read_parquet_schema(spark: SparkSession, path: str) -> str | None:
    """Return a file's Parquet schema, which unlike Spark's has time units, or None if corrupt."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    try:
        footer = reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
    except Py4JJavaError as error:
        # Re-raise anything but corruption: other errors, such as storage errors, may be transient.
        if re.search(
            "is not a Parquet file|corrupted file|can not read class", str(error)
        ):
            return None
        raise
    return footer.getFileMetaData().getSchema().toString()


def _read_parquet_files(
    spark: SparkSession, parquet_schema: str, paths: list[str]
) -> DataFrame:
    """Read files that share a Parquet schema, flooring nanosecond timestamps to microseconds."""
    escaped_paths = (re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths)
    try:
        df = spark.read.parquet(*escaped_paths)
    except (AnalysisException, Py4JJavaError) as error:
        if "PARQUET_TYPE_" in str(error):
            raise DeliveryRejectedError(
                "it has a type that Spark cannot read"
            ) from error
        raise
    for name, is_adjusted_to_utc in _NANOSECOND_COLUMN.findall(parquet_schema):
        timestamp_col = F.expr(
            f"timestamp_micros(`{name}` DIV 1000 - int(`{name}` % 1000 < 0))"
        )
        df = df.withColumn(
            name,
            (
                timestamp_col
                if is_adjusted_to_utc == "true"
                else timestamp_col.cast("timestamp_ntz")
            ),
        )
    return df
