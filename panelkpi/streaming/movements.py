"""Streaming ingestion of the purchase feed.

The feed is read as an unbounded file stream in arrival order.  Every micro-batch sends rows with
no purchase date to a dead-letter folder; the rest is upserted into the month-partitioned clean
line table, keeping per line the row with the latest ``loaded_at``.  The clean table itself is the
state: nothing is held in streaming state stores, no watermark is needed and no row is ever
dropped for lateness, however late it was loaded.

Late and restated lines reach back over many months, and each merge rewrites the months it touches.
A stream that keeps running merges every micro-batch at once.  A scheduled run sets its micro-batches
aside and merges them together at its end, so a backlog costs in proportion to its size, not to its
size times the number of micro-batches.

Restarts are exact: a micro-batch replayed after a failure rewrites its own dead-letter folder
and its upsert is idempotent (latest load wins, ties keep the stored row).  Rows that a stopped run had set
aside are merged by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkpi.sources import schemas
from panelkpi.sources.ingest import merge_latest_lines
from panelkpi.sources.storage import file_system


def _dated_rows(batch: DataFrame, batch_id: int, dead_letter_path: str) -> DataFrame:
    """The rows with a purchase date; the others go to the batch's dead-letter folder."""
    dead = batch.where(F.col("movedate").isNull()).withColumn("reason", F.lit("null movedate"))
    dead.write.mode("overwrite").parquet(f"{dead_letter_path}/batch={batch_id}")
    return batch.where(F.col("movedate").isNotNull())


def upsert_batch(sink_path: str, dead_letter_path: str):
    """The foreachBatch function of a stream that keeps running."""

    def run(batch: DataFrame, batch_id: int) -> None:
        merge_latest_lines(batch.sparkSession, sink_path, _dated_rows(batch, batch_id, dead_letter_path))

    return run


def _pending(sink_path: str) -> str:
    return f"{sink_path.rstrip('/')}_pending"


def set_aside_batch(sink_path: str, dead_letter_path: str, made: list[str]):
    """The foreachBatch function of a scheduled run; adds the folders it writes to ``made``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        path = f"{_pending(sink_path)}/{uuid.uuid4().hex}"
        _dated_rows(batch, batch_id, dead_letter_path).write.parquet(path)
        made.append(path)

    return run


def merge_pending(spark: SparkSession, sink_path: str, made: list[str]) -> None:
    """Merge all rows set aside for the table at ``sink_path``, also those of runs that stopped early.

    A folder is whole once it has Spark's ``_SUCCESS`` file; the batch of any other is replayed. Merged
    folders listed in ``made`` are removed, those of earlier runs get a ``.done`` file.
    """
    fs, folder = file_system(spark, _pending(sink_path))
    if not fs.exists(folder):
        return
    names = {entry.getPath().getName() for entry in fs.listStatus(folder)}
    paths = [f"{_pending(sink_path)}/{n}" for n in sorted(names) if not n.endswith(".done") and f"{n}.done" not in names]
    paths = [p for p in paths if fs.exists(file_system(spark, f"{p}/_SUCCESS")[1])]
    if not paths:
        return
    merge_latest_lines(spark, sink_path, spark.read.schema(schemas.MOVEMENTS).parquet(*paths))
    for path in paths:
        if path in made:
            fs.delete(file_system(spark, path)[1], True)
        else:
            fs.create(file_system(spark, f"{path}.done")[1]).close()


def start_line_stream(spark: SparkSession, source_path: str, sink_path: str, checkpoint_path: str,
                      dead_letter_path: str, files_per_trigger: int = 1, available_now: bool = True
                      ) -> StreamingQuery:
    """Start the stream from the Parquet files arriving in ``source_path``.

    With ``available_now`` everything present is processed and merged before the call returns (a
    scheduled run); otherwise the query keeps polling for new files.
    """
    stream = (
        spark.readStream.schema(schemas.MOVEMENTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_path)
    )
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
    made: list[str] = []
    if not available_now:
        merge_pending(spark, sink_path, made)
        return writer.foreachBatch(upsert_batch(sink_path, dead_letter_path)).trigger(processingTime="1 minute").start()
    query = writer.foreachBatch(set_aside_batch(sink_path, dead_letter_path, made)).trigger(availableNow=True).start()
    query.awaitTermination()
    merge_pending(spark, sink_path, made)
    return query
