import os
import uuid
from functools import partial
from itertools import count

import pytest

from skyledger.plans.lakehouse import Lakehouse
from skyledger.session import build_session
from skyledger.sources.literals import literal_rows
from skyledger.weather import LANDED_SCHEMA
from tests.odd_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # On such small tables, the JVM's optimizing compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return a directory of realistic input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(literal_rows, spark)


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small input tables with tied values and malformed records."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    """Return a new lakehouse with no tables."""
    return Lakehouse(spark, str(tmp_path / f"lake_{uuid.uuid4().hex[:8]}"))


@pytest.fixture
def deliver(frame, lake):
    """Return a function that writes rows as a new delivery in the landing directory of ``lake``."""
    delivery_ids = count(1)

    def write_delivery(*rows: tuple) -> None:
        frame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(
            f"{lake.landing}/d{next(delivery_ids)}"
        )

    return write_delivery
