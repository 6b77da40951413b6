"""Start the streaming jobs.

Each job stores its tables and Spark checkpoint under one folder. When restarted with the same
folder, it resumes from the checkpoint: Spark replays the unfinished micro-batch, and table writes are
idempotent per batch ID. No job uses a watermark, because arbitrarily late rows must still be counted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bucketframe.sources import paths


def start_stream(
    stream: DataFrame,
    folder: str,
    handle_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query that runs every `trigger_interval`, such as "1 minute".

    Without an interval, the query processes all available input and then stops.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch)
    writer = writer.option("checkpointLocation", paths.join(folder, "checkpoint"))
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start()
