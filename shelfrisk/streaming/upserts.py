"""Start streaming queries that write to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, base_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under `base_dir`.

    With a trigger `interval` such as `"5 minutes"` it keeps running; otherwise it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{base_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def start_upserts(
    stream_df: DataFrame,
    upsert: Callable[[DataFrame], None],
    base_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `upsert` on each micro-batch of new or changed rows. It must be idempotent, as restarts can replay one."""
    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(
            lambda df, _: upsert(df)
        ),
        base_dir,
        interval,
    )
