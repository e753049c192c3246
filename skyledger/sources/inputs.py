"""Input table readers for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import configure_session

# Passing 'catalog:weather.' as the data directory reads the table or view weather.<name>.
CATALOG_PREFIX = "catalog:"


def read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session, then read ``<data_dir>/<name>.parquet`` or the catalog table."""
    configure_session(spark)
    if str(data_dir).startswith(CATALOG_PREFIX):
        return spark.table(data_dir.removeprefix(CATALOG_PREFIX) + name)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_input_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``."""
    return [read_input_table(spark, data_dir, name) for name in names]
