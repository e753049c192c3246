"""Storage layout of the lakehouse layers. These tables are the only state shared between steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.operators.grouping import latest_per_key
from skyledger.readings import BY_DATE, BY_OBSERVATION_DAY
from skyledger.session import configure_session
from skyledger.sources.cursors import TableCursorStore
from skyledger.sources.files import Folder
from skyledger.sources.inputs import CATALOG_PREFIX
from skyledger.sources.journal import Journal
from skyledger.sources.tables import Partitioning, Table, sql_name_from_path
from skyledger.streaming.bronze import BronzeTable
from skyledger.weather import (
    CURSOR_SCHEMA,
    GOLD_SCHEMA,
    OUTCOME_SCHEMA,
    QUARANTINE_SCHEMA,
    RESPELLING_SCHEMA,
    RESPONSE_SCHEMA,
    SERVING_SCHEMA,
    SILVER_SCHEMA,
    STAGING_SCHEMA,
)

_BY_FETCH_DAY = Partitioning("fetch_date", "date(fetched_at)")
_BY_MONTH = Partitioning("obs_month", "trunc(obs_date, 'month')")
_BY_REPAIR = Partitioning("repair_no", "repair_no", "INT")


class Lakehouse:
    """The tables of one deployment, each in its own folder under ``root``.

    In Spark's catalog they are ``<namespace>.silver`` and so on; the namespace defaults to the name
    of the root folder. Hourly tables and gold are partitioned by ``obs_date``. The date is part of
    their key, so a correction never moves a row between partitions and a run rewrites only the
    affected partitions.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = configure_session(spark)
        self.root = root = root.rstrip("/")
        self.namespace = namespace = namespace or sql_name_from_path(root)

        def make_table(
            name: str, schema: str, partitioning: Partitioning | None = None
        ) -> Table:
            return Table(
                spark, f"{root}/{name}", schema, partitioning, f"{namespace}.{name}"
            )

        self.responses = make_table("responses", RESPONSE_SCHEMA)
        self.response_history = make_table(
            "response_history", RESPONSE_SCHEMA, _BY_FETCH_DAY
        )
        self.response_outcomes = make_table("response_outcomes", OUTCOME_SCHEMA)
        self.staging = make_table("staging", STAGING_SCHEMA, BY_OBSERVATION_DAY)
        self.cursors = TableCursorStore(make_table("cursors", CURSOR_SCHEMA))
        self.landing = f"{root}/landing"
        self.bronze = BronzeTable(spark, f"{root}/bronze", f"{namespace}.bronze")
        self.silver = make_table("silver", SILVER_SCHEMA, BY_OBSERVATION_DAY)
        self.quarantine = make_table("quarantine", QUARANTINE_SCHEMA, _BY_REPAIR)
        self.respellings = make_table("respellings", RESPELLING_SCHEMA)
        self.gold = make_table("gold", GOLD_SCHEMA, BY_DATE)
        self.serving = make_table("serving", SERVING_SCHEMA, _BY_MONTH)
        self.monitors = Folder(spark, f"{root}/monitors")
        self.runs = Journal(spark, f"{root}/runs")

    def memory(self, step: str) -> Journal:
        """Return the journal that tracks a step's progress."""
        return Journal(self.spark, f"{self.root}/progress/{step}")

    def tables(self) -> list[Table]:
        """Return all tables except the monitor tables."""
        direct_tables = (
            value for value in vars(self).values() if isinstance(value, Table)
        )
        return [
            *direct_tables,
            self.cursors.table,
            self.bronze.table(),
            self.bronze.withdrawn(),
        ]

    def superseded(self) -> list[str]:
        """Return the data folder paths no longer used by any table, including monitor tables."""
        monitor_tables = (
            Table(self.spark, self.monitors / f"{job}/tables/{name}", StructType())
            for job in self.monitors.entries()
            for name in self.monitors.entries(f"{job}/tables")
        )
        return [
            path
            for table in (*self.tables(), *monitor_tables)
            for path in table.superseded()
        ]

    def cities(self) -> DataFrame:
        """Return the cities with API responses in the latest run."""
        latest = latest_per_key(
            self.responses.read().drop("body"), ["city"], ["fetched_at"]
        )
        return latest.select("city", "latitude", "longitude")

    def as_inputs(self) -> str:
        """Register the layers as temp views for the built-in queries; return their ``data_dir``."""
        staged = self.staging.read()
        gold = self.gold.read()
        inputs = {
            "cities": self.cities(),
            "api_responses": self.response_history.read().drop("latitude", "longitude"),
            # Parquet staging has no row IDs, so use a hash of the key as a surrogate.
            "staged_readings": staged.selectExpr("xxhash64(city, obs_time) AS id", "*"),
            "export_cursors": self.cursors.table.read(),
            "landed_readings": self.bronze.as_landed(),
            "silver_readings": self.silver.read(),
            "gold_extract": gold.selectExpr(
                *(f"string({name})" for name in gold.columns)
            ),
            "serving_daily": self.serving.read(),
            "serving_recent": self.serving.read(),
        }
        prefix = f"{sql_name_from_path(self.namespace)}_"
        for name, rows in inputs.items():
            rows.createOrReplaceTempView(prefix + name)
        return CATALOG_PREFIX + prefix
