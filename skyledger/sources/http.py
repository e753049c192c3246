"""HTTP source that sends one request per row from the executors."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skyledger.session import register_pickle_by_value

TIMEOUT_SECONDS = 30

# Takes a full URL and a timeout in seconds and returns (status, body). May raise any exception.
Transport = Callable[[str, float], tuple[int, str]]

register_pickle_by_value(__name__)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send one GET without retries (the default transport). Error statuses do not raise."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


def fetch_entities(
    entities_df: DataFrame,
    url: str,
    columns: Sequence[str],
    query_params: Mapping[str, object],
    transport: Transport = http_get,
    num_tasks: int | None = None,
    connections_per_task: int = 8,
) -> DataFrame:
    """Request ``url`` once per row, passing the row's ``columns`` and the fixed ``query_params``.

    Adds ``http_status`` and ``body``, both null if no response was received. Concurrency is limited
    to ``num_tasks * connections_per_task`` requests. Every action on the result resends the
    requests, so materialize it before use.
    """

    def send_request(entity: dict) -> tuple[int | None, str | None]:
        url_parts = urlsplit(url)
        query = "&".join(
            filter(None, [url_parts.query, urlencode({**entity, **query_params})])
        )
        try:
            return transport(url_parts._replace(query=query).geturl(), TIMEOUT_SECONDS)
        except Exception:
            # Catch all errors so that one failed request does not affect the other rows.
            return None, None

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                responses = list(
                    pool.map(send_request, batch.select(columns).to_pylist())
                )
                statuses = pa.array([status for status, _ in responses], pa.int32())
                bodies = pa.array([body for _, body in responses], pa.string())
                yield batch.append_column("http_status", statuses).append_column(
                    "body", bodies
                )

    schema = (
        StructType([*entities_df.schema])
        .add("http_status", "integer")
        .add("body", "string")
    )
    num_tasks = num_tasks or entities_df.sparkSession.sparkContext.defaultParallelism
    return entities_df.repartition(num_tasks).mapInArrow(fetch_partition, schema)
