"""Running streaming queries to completion and committing their output once.

``run_until_caught_up`` starts a query with ``availableNow`` (read all input that
exists now, in as many micro-batches as the source limits allow, then stop) and
waits for it, without a time limit unless the caller gives one. A stopped query resumes from its checkpoint: offsets and
state are restored, and a micro-batch that was interrupted is replayed.

Sinks commit each micro-batch exactly once: the file sink records committed
files in its own log, and ``batch_folder_sink`` overwrites the folder named
after the batch id, so a replayed batch replaces its earlier attempt instead of
adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; past ``timeout_s``, if one is
    given, stop it and fail. A failed query raises its own error."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def write_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, options: dict[str, str] | None = None,
                timeout_s: float | None = None, trigger: dict | None = None) -> StreamingQuery | None:
    """Append a stream to files, exactly once, until caught up.

    With a ``trigger``, such as ``{"processingTime": "10 seconds"}``, the query keeps
    running and is returned; the caller waits for it or stops it.
    """
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.start(path)
    return query if trigger else run_until_caught_up(query, timeout_s)


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def batch_folder_sink(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
    return write


def foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", timeout_s: float | None = None,
                  trigger: dict | None = None) -> StreamingQuery | None:
    """Run ``fn(batch, batch_id)`` per micro-batch until caught up, or, with a ``trigger``,
    continuously: then the running query is returned."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).foreachBatch(fn).start())
    return query if trigger else run_until_caught_up(query, timeout_s)


def read_latest(spark, path: str, keys: list[str], fmt: str = "parquet") -> DataFrame:
    """The last version of each key in a folder written by ``batch_folder_sink``
    from an update-mode query: the row from the highest batch id."""
    from pyspark.sql import functions as F

    rows = spark.read.format(fmt).load(path)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id"))
    return rows.groupBy(*keys).agg(latest.alias("_l")).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in values])
