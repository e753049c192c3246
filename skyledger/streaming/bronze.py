"""Bronze layer: every landed row exactly once, unmodified except for two added lineage columns."""

from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.errors import StepFailed
from skyledger.functions.times import parse_batch_time
from skyledger.operators.grouping import with_keys, without_keys
from skyledger.scratch import materialize
from skyledger.sources.files import Folder
from skyledger.sources.journal import Journal
from skyledger.sources.literals import literal_rows
from skyledger.sources.tables import Partitioning, Table
from skyledger.streaming.runner import run_available_now, stream_new_paths
from skyledger.streaming.schemas import validate_deliveries
from skyledger.weather import LANDED_SCHEMA, READING_KEY, VERSION_COLUMN

LINEAGE_SCHEMA = "_source_file STRING, _loaded_at TIMESTAMP"

_BY_LOAD = Partitioning("load_no", "load_no", "INT")
_BATCH_LABEL_FROM_PATH = (
    r"nullif(regexp_extract(_source_file, r'.*/(batch_\d{8}T\w+)'), '')"
)
_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def add_lineage(files: DataFrame) -> DataFrame:
    """Add each row's source file path and load timestamp."""
    return files.selectExpr(
        "*", "_metadata.file_path AS _source_file", "current_timestamp() AS _loaded_at"
    )


class BronzeTable:
    """The catalog table ``name``, ingested from a landing directory with one partition per load.

    The data, the streaming checkpoint and the persisted schema share one directory, because none
    of them is valid without the others.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark = spark
        self.path = path
        self.name = name
        self._schemas = Journal(spark, f"{path}/schema")

    def ingest(self, landing_dir: str) -> None:
        """Load the landing files that have not been loaded yet, then stop.

        A delivery is a top-level file or directory in ``landing_dir``. A delivery with a corrupt
        file or a type conflict is rejected in full without blocking the others. The run that
        detects it raises StepFailed after loading the valid deliveries.
        """
        root_uri = Folder(self.spark, landing_dir).uri()
        rejected = {}

        def process_batch(files: DataFrame, load_no: int) -> None:
            deliveries = defaultdict(list)
            for (path,) in files.collect():
                deliveries[path.removeprefix(root_uri).split("/")[1]].append(path)
            rejected.update(self._load(files.sparkSession, deliveries, load_no))

        writer = stream_new_paths(self.spark, landing_dir).writeStream.foreachBatch(
            process_batch
        )
        run_available_now(writer, f"{self.path}/checkpoint")
        if rejected:
            reasons = "; ".join(
                f"{name}: {reason}" for name, reason in rejected.items()
            )
            raise StepFailed(f"refused deliveries: {reasons}")

    def schema(self) -> StructType:
        """Return the persisted landing schema, or the default if none, plus the lineage columns."""
        landed_fields = self._remembered_schema().fields or StructType.fromDDL(
            LANDED_SCHEMA
        )
        return StructType([*landed_fields, *StructType.fromDDL(LINEAGE_SCHEMA)])

    def table(self) -> Table:
        """Return the underlying table, with the current schema plus ``load_no``."""
        schema = self.schema().add(_BY_LOAD.column, "integer")
        return Table(self.spark, f"{self.path}/rows", schema, _BY_LOAD, self.name)

    def withdrawn(self) -> Table:
        """Return the table of withdrawn rows, with each row's batch name in ``_batch``."""
        schema = self.schema().add("_batch", "string")
        return Table(
            self.spark, f"{self.path}/withdrawn", schema, name=f"{self.name}_withdrawn"
        )

    def read(self) -> DataFrame:
        """Read all loaded rows. A column is null in rows loaded before it was added."""
        return self.table().read().drop(_BY_LOAD.column)

    def as_landed(self) -> DataFrame:
        """Read all loaded rows with ``batch_name`` and ``landed_at`` instead of lineage columns.

        Values missing from the source file are derived from the batch label in its path, falling
        back to the parent directory name and the load timestamp.
        """
        df = _with_batch_label(
            _union(self.read(), literal_rows(self.spark, [], LANDED_SCHEMA))
        )
        landed_at_expr = f"coalesce(landed_at, {parse_batch_time(_BATCH_LABEL_FROM_PATH)}, _loaded_at::TIMESTAMP_NTZ)"
        return df.selectExpr(
            *READING_KEY,
            "payload",
            VERSION_COLUMN,
            "_batch AS batch_name",
            f"{landed_at_expr} AS landed_at",
        )

    def withdraw(self, batches: DataFrame) -> DataFrame:
        """Move batches, identified by ``batch_name``, to the withdrawn table and return their rows.

        Withdrawn batches are not reloaded if they are redelivered.
        """
        table, withdrawn = self.table(), self.withdrawn()
        batch_names_df = materialize(
            batches.selectExpr("batch_name AS _batch").distinct()
        )
        to_withdraw_df = materialize(
            with_keys(_with_batch_label(table.read()), batch_names_df)
        )
        if partitions := table.partitions_of(to_withdraw_df):
            withdrawn.update(
                materialize(to_withdraw_df.select("_batch").distinct()),
                lambda _: to_withdraw_df,
            )
            table.replace(
                without_keys(_with_batch_label(table.read(partitions)), batch_names_df),
                partitions,
                gather=False,
            )
        return with_keys(withdrawn.read(), batch_names_df)

    def _remembered_schema(self) -> StructType:
        return StructType.fromJson(self._schemas.read().get("schema", {"fields": []}))

    def _load(
        self, session: SparkSession, deliveries: dict, load_no: int
    ) -> dict[str, str]:
        """Write a load's partition, overwriting it on retry, and return the rejected deliveries."""
        current_schema = self._remembered_schema()
        validation = validate_deliveries(session, deliveries, current_schema)
        if validation.schema != current_schema or validation.refused:
            schema_json = validation.schema.jsonValue()
            self._schemas.add({"schema": schema_json, "refused": validation.refused})
        if validation.files:
            dfs = map(add_lineage, validation.read(session))
            df = reduce(_union, dfs, literal_rows(session, [], self.schema()))
            if (withdrawn := self.withdrawn()).locations():
                withdrawn_batches_df = withdrawn.read().select("_batch").distinct()
                df = without_keys(_with_batch_label(df), withdrawn_batches_df)
            load_df = df.withColumn(_BY_LOAD.column, F.lit(load_no))
            self.table().replace(load_df, [str(load_no)], gather=False)
        return validation.refused


def _with_batch_label(df: DataFrame) -> DataFrame:
    batch_name_expr = "batch_name" if "batch_name" in df.columns else "NULL"
    parent_dir_expr = "split_part(_source_file, '/', -2)"
    return df.selectExpr(
        "*",
        f"coalesce({batch_name_expr}, {_BATCH_LABEL_FROM_PATH}, {parent_dir_expr}) AS _batch",
    )
