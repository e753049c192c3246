"""Replay historical rows into a landing folder, one delivery at a time.

Use it to rebuild tables from an archive, or to test a streaming job on real data.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.functions.times import timestamp_ntz_literal
from skyledger.sources.files import Folder, TemporaryFolder
from skyledger.sources.tables import COMPRESSION

_MIN_ROWS_PER_FILE = 10_000


def compute_delivery_cutoffs(
    landed_df: DataFrame, num_deliveries: int
) -> list[datetime]:
    """Return cutoffs that split the ``landed_at`` range into ``num_deliveries`` equal intervals."""
    start, end = landed_df.selectExpr("min(landed_at)", "max(landed_at)").first()
    if start is None:
        return []
    return [
        start + (end - start) * i / num_deliveries for i in range(1, num_deliveries)
    ]


def replay(
    landed_df: DataFrame, landing_dir: str, cutoffs: Sequence[datetime] = ()
) -> Iterator[int]:
    """Deliver the rows landed before each cutoff in turn, followed by the remaining rows.

    All files are written in one pass to a hidden staging folder, and each delivery is published
    with a single rename. Yields the 1-based number after each delivery. Empty ones add no files.
    """
    spark = landed_df.sparkSession
    deliveries = range(1, len(cutoffs) + 2)
    delivery_expr = " + ".join(
        [
            "1",
            *(
                f"int(landed_at >= {timestamp_ntz_literal(cutoff)})"
                for cutoff in cutoffs
            ),
        ]
    )
    writer = landed_df.selectExpr(
        "*", f"{delivery_expr} AS delivery"
    ).write.partitionBy("delivery")
    # Limit the file size so that all cores can read each delivery in parallel.
    target_file_count = len(deliveries) * spark.sparkContext.defaultParallelism
    writer.option(
        "maxRecordsPerFile",
        max(landed_df.count() // target_file_count, _MIN_ROWS_PER_FILE),
    )
    with TemporaryFolder(spark, landing_dir) as staging_dir:
        writer.parquet(staging_dir / "rows", compression=COMPRESSION)
        for delivery in deliveries:
            partition_path = f"rows/delivery={delivery}"
            if staging_dir.exists(partition_path):
                Folder(spark, landing_dir).rename(
                    f"{staging_dir.name}/{partition_path}", f"replay_{delivery:04d}"
                )
            yield delivery


def deliver_all(landed_df: DataFrame, landing_dir: str) -> None:
    """Write the full history to the landing folder as a single delivery."""
    list(replay(landed_df, landing_dir))
