"""Structured Streaming form of the cleaning.

Swap events are read as a file stream with the declared schema, in arrival
(file) order.  Each micro-batch is merged into the stored table with
``merge_batch`` inside ``foreachBatch``; the stream's checkpoint keeps the
consumed offsets.  If a batch is replayed after a failure, the merge finds
its event_ids already stored and changes nothing, so the table holds every
event once - the exactly-once result comes from the idempotent merge, not
from the sink.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from swapkit.config import DEFAULT, CleaningRules
from swapkit.sources.schemas import SWAP_EVENTS
from swapkit.streaming.merge import merge_batch


def run_clean_stream(
    spark: SparkSession,
    source_path: str,
    root: str,
    checkpoint: str,
    after_merge: Callable[[], None] | None = None,
    max_files_per_trigger: int | None = None,
    rules: CleaningRules = DEFAULT.cleaning,
) -> None:
    """Consume everything available at ``source_path`` and stop (a run can be
    repeated: it resumes from the checkpoint).  ``source_path`` is a folder of
    files, whatever its name, or one file.  ``after_merge`` is called after each
    micro-batch, a replayed one too.

    All files that wait are one micro-batch: a merge rewrites each month that it
    reaches, so a backlog taken file by file would rewrite the same months again
    for every file.  ``max_files_per_trigger`` sets smaller batches, with the same
    result."""
    reader = spark.readStream.schema(SWAP_EVENTS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(SWAP_EVENTS).parquet(source_path).inputFiles()
    if [os.path.basename(f) for f in files] == [os.path.basename(source_path)]:
        # Streams read folders: take the parent, restricted to this name.
        reader = reader.option("pathGlobFilter", os.path.basename(source_path))
        source_path = os.path.dirname(source_path)
    source = reader.parquet(source_path)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(batch.sparkSession, root, batch, [f"epoch-{epoch_id}"], rules)
        if after_merge is not None:
            after_merge()

    query = (
        source.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
