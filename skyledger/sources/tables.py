"""Parquet tables in Spark's catalog, whose partitions are replaced by changing their location.

Spark cannot merge into Parquet, and an interrupted overwrite loses rows. New data is therefore
written to a new numbered directory, and ``ALTER TABLE`` then points the partitions at it. Any
session that shares the catalog can read the table by name. Nothing is deleted;
``Table.superseded`` lists the directories that a retention job may remove.
"""

import hashlib
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.operators.grouping import with_keys, without_keys
from skyledger.sources.files import Folder, TemporaryFolder

# Partition names for a null partition value and for an unpartitioned table.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SINGLE_PARTITION = "rows"

# Compresses payloads much better than the default codec.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression for its ``value``, such as a row's date.

    A partition's name is its value as a string. Names are collected to the driver, so the partition
    count must be bounded by the calendar or the number of runs.
    """

    column: str
    value: str
    type: str = "DATE"

    def literal(self, name: str) -> str:
        return "NULL" if name == NULL_PARTITION else f"'{name}'"

    def is_one_of(self, names: Collection[str]) -> str:
        values = [
            f"{self.type}('{name}')" for name in sorted(names) if name != NULL_PARTITION
        ]
        predicate = f"{self.column} IN ({', '.join(values)})" if values else "false"
        return (
            f"{predicate} OR {self.column} IS NULL"
            if NULL_PARTITION in names
            else predicate
        )


@dataclass(frozen=True)
class PrepartitionedRows:
    """Rows that are already clustered by partition and can be written without another shuffle."""

    rows: DataFrame


class Table:
    """The catalog table ``name``, stored under ``path``. Supports one writer at a time.

    The table is registered on first use, and recovered from its directories if the catalog did not
    persist between applications. The default name is derived from the path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partitioning: Partitioning | None = None,
        name: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partitioning = partitioning
        self.name = (
            name
            or f"{sql_name_from_path(path)}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
        )
        self._folder = Folder(spark, path)
        self._last_write: int | None = None

    def ensure(self) -> None:
        """Create the namespace and table if missing, keeping data; recover an interrupted write."""
        if self._last_write is not None:
            return
        self._register()
        locations = self.locations()
        registered = self._registered_partitions()
        last_write = max(
            (_parse_write_number(folder) for folder in locations.values()), default=0
        )
        to_sync = {
            p: f
            for p, f in locations.items()
            if p not in registered or _parse_write_number(f) == last_write
        }
        self._point_at(to_sync, registered)
        self._last_write = last_write

    def partitions(self) -> set[str]:
        """Return the table's partition names, including those of emptied partitions."""
        self.ensure()
        return self._registered_partitions()

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        if self.partitioning is None:
            return {SINGLE_PARTITION}
        spec = self.partitioning
        names_df = df.selectExpr(
            _partition_name_expr(
                spec.column if spec.column in df.columns else spec.value
            )
        )
        return {row[0] for row in names_df.distinct().collect()}

    def partition_name(self) -> str:
        """Return the SQL expression for a row's partition name."""
        return _partition_name_expr(self.partitioning.value)

    def locations(self) -> dict[str, str]:
        """Return each partition's latest directory, relative to the table path."""
        return {
            _parse_partition_name(folder): folder for folder in self._written_folders()
        }

    def superseded(self) -> list[str]:
        """Return the paths of the directories that the table no longer references."""
        unused = set(self._written_folders()) - set(self.locations().values())
        return [self._folder / folder for folder in sorted(unused)]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions, as of when the result is first evaluated."""
        return self._declared(self._scan(partitions))

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``. See ``update`` for the requirements on ``keys``."""
        return self._declared(with_keys(self._scan(self.partitions_of(keys)), keys))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the whole table or only ``partitions``, emptying any that receive no rows.

        If ``gather`` is true, the rows are rebalanced to produce well-sized files.
        """
        self._write(self._stored_form(df, gather), partitions)

    def rewrite(
        self,
        partitions: Collection[str] | None,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite all or selected partitions with ``transform`` applied to their rows."""
        self.replace(transform(self.read(partitions)), partitions)

    def update(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame | PrepartitionedRows],
    ) -> set[str]:
        """Replace the rows matching ``keys`` with the result of applying ``transform`` to them.

        Returns the affected partitions. ``keys`` is evaluated several times and must contain the
        partition column or the columns it is derived from. If Spark can broadcast the keys,
        unmatched rows are not shuffled, so prefer coarse keys such as city and date. Transformed
        rows are rebalanced into well-sized files unless returned as ``PrepartitionedRows``.
        """
        if partitions := self.partitions_of(keys):
            existing_df = self._scan(partitions)
            result = transform(self._declared(with_keys(existing_df, keys)))
            is_prepartitioned = isinstance(result, PrepartitionedRows)
            updated_df = self._stored_form(
                result.rows if is_prepartitioned else result, not is_prepartitioned
            )
            unmatched_df = self._stored_form(
                without_keys(existing_df, keys), gather=False
            )
            self._write(unmatched_df.union(updated_df), partitions)
        return partitions

    def gather(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` and rebalance to produce well-sized files."""
        return self._declared(self._stored_form(df, gather=True))

    def append(self, df: DataFrame, gather: bool = True) -> None:
        """Append files to the partitions in place. An interruption may leave a partial append."""
        self.ensure()
        columns = self.spark.table(self.name).columns
        self._stored_form(df, gather).select(*columns).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def _scan(self, partitions: Collection[str] | None) -> DataFrame:
        self.ensure()
        df = self.spark.table(self.name)
        spec = self.partitioning
        return (
            df.filter(spec.is_one_of(partitions))
            if spec and partitions is not None
            else df
        )

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def _register(self) -> None:
        spark, spec = self.spark, self.partitioning
        data_fields = [
            field for field in self.schema if not spec or field.name != spec.column
        ]
        if spark.catalog.tableExists(self.name):
            if spark.catalog.getTable(self.name).description != self._folder.uri():
                raise ValueError(
                    f"the catalog has a table {self.name} that is not at {self.path}"
                )
            if (
                spark.table(self.name).schema.fields[: -1 if spec else None]
                == data_fields
            ):
                return
            # The table is external, so dropping it does not delete its files.
            spark.sql(f"DROP TABLE {self.name}")
        if namespace := self.name.rpartition(".")[0]:
            parent_location = _quote_sql_string(self._folder.uri().rpartition("/")[0])
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {parent_location}"
            )
        initial_folder = (
            _format_write_number(0)
            if spec
            else f"{_format_write_number(0)}/{SINGLE_PARTITION}"
        )
        self._folder.create(initial_folder)
        spark.sql(
            f"""
            CREATE TABLE {self.name} ({StructType(data_fields).toDDL()}) USING parquet
            OPTIONS (compression '{COMPRESSION}')
            {f"PARTITIONED BY ({spec.column} {spec.type})" if spec else ""}
            LOCATION {_quote_sql_string(self._folder.uri(initial_folder))} COMMENT {_quote_sql_string(self._folder.uri())}"""
        )

    def _registered_partitions(self) -> set[str]:
        if self.partitioning is None:
            return {SINGLE_PARTITION}
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {_parse_partition_name(row[0]) for row in partition_rows}

    def _point_at(self, locations: dict[str, str], registered: set[str]) -> None:
        add_clauses = []
        spec = self.partitioning
        root_uri = self._folder.uri()
        for name, folder in locations.items():
            partition_clause = (
                f"PARTITION ({spec.column} = {spec.literal(name)})" if spec else ""
            )
            location_clause = f"LOCATION {_quote_sql_string(f'{root_uri}/{folder}')}"
            if name in registered:
                self.spark.sql(
                    f"ALTER TABLE {self.name} {partition_clause} SET {location_clause}"
                )
            else:
                add_clauses.append(f"{partition_clause} {location_clause}")
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(add_clauses)}")

    def _written_folders(self) -> list[str]:
        write_dirs = filter(str.isdigit, self._folder.entries())
        return [
            f"{write_dir}/{entry}"
            for write_dir in write_dirs
            for entry in self._folder.entries(write_dir)
        ]

    def _stored_form(self, df: DataFrame, gather: bool) -> DataFrame:
        column_exprs = {
            f.name: f"CAST(`{f.name}` AS {f.dataType.simpleString()})"
            for f in self.schema
        }
        if spec := self.partitioning:
            column_exprs[spec.column] = f"{spec.type}({spec.value})"
        df = df.selectExpr(
            *(f"{expr} AS `{name}`" for name, expr in column_exprs.items())
        )
        # Rebalancing compacts a small partition into one file and splits a large one across tasks.
        return df.hint("rebalance", spec.column) if spec and gather else df

    def _write(self, df: DataFrame, partitions: Collection[str] | None) -> None:
        registered = self.partitions()
        spec = self.partitioning
        while self._folder.exists(_format_write_number(self._last_write + 1)):
            self._last_write += 1
        write_number = self._last_write + 1
        with TemporaryFolder(self.spark, self.path) as staging:
            if spec is None:
                df.write.parquet(
                    staging / f"new/{SINGLE_PARTITION}", compression=COMPRESSION
                )
            else:
                df.write.partitionBy(spec.column).parquet(
                    staging / "new", compression=COMPRESSION
                )
                written = set(map(_parse_partition_name, staging.entries("new")))
                if partitions is not None and (unexpected := written - set(partitions)):
                    raise ValueError(
                        f"rows lie outside the replaced partitions: {sorted(unexpected)}"
                    )
                for empty_partition in (
                    set(registered if partitions is None else partitions) - written
                ):
                    staging.create(f"new/{spec.column}={empty_partition}")
            folders = [
                f"{_format_write_number(write_number)}/{entry}"
                for entry in staging.entries("new")
            ]
            # If the write is interrupted after this point, the next ``ensure`` handles recovery.
            self._last_write = None
            self._folder.rename(
                f"{staging.name}/new", _format_write_number(write_number)
            )
        self._point_at(
            {_parse_partition_name(folder): folder for folder in folders}, registered
        )
        self._last_write = write_number


def sql_name_from_path(path: str) -> str:
    """Convert the last component of a path to a SQL identifier."""
    return re.sub(
        r"\W|^(?=\d)", "_", path.rstrip("/").rpartition("/")[2].lower(), flags=re.ASCII
    )


def _partition_name_expr(value_expr: str) -> str:
    return f"coalesce(string({value_expr}), '{NULL_PARTITION}')"


def _format_write_number(write_number: int) -> str:
    return f"{write_number:08d}"


def _parse_write_number(folder: str) -> int:
    return int(folder.partition("/")[0])


def _parse_partition_name(folder: str) -> str:
    return re.split("[/=]", folder)[-1]


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"
