"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("temporary_results", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Local mode defaults to a temporary one, deleted on exit."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for a job's tables. It is not cleaned up when the job ends."""
    return f"{get_checkpoint_folder(spark)}/{label}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files in shared storage and read it back.

    The result survives executor loss. As a join input it has a known size, so Spark can decide
    whether to broadcast it, and its own shuffle, which Spark needs to split a skewed key on the
    other side. The files are deleted when ``temporary_results`` exits, or else when Spark exits.
    """
    return _write(df, _scope.get())


def materialized(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and clean up its intermediate results."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_scope = _scope.get()
        with temporary_results():
            return _write(job(*args, **kwargs), caller_scope)

    return wrapper


def _write(df: DataFrame, scope: ExitStack | None) -> DataFrame:
    spark = df.sparkSession
    temp_dir = TemporaryFolder(spark, get_checkpoint_folder(spark))
    if scope is not None:
        scope.enter_context(temp_dir)
    df.write.parquet(temp_dir / "rows")
    return spark.read.schema(df.schema).parquet(temp_dir / "rows")


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete the results materialized in this block or decorated function on exit.

    Used by jobs that persist their output, so long-running streams do not accumulate files.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its partitioning and row order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()
