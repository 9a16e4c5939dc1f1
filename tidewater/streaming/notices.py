"""Notices for metrics that pass their high threshold, at most one per period and metric of a host.

The topic is read as a stream whose batches follow each other in the order of the topic.
Each batch leaves three tables: the breaches it added, its notices, and for each host and
metric the time of the last notice with the breaches held back since. They lie in folders
named after the batch, as the messages do, so a batch that is repeated after a failure
replaces its first attempt and no notice is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.enrich import lookup_join
from tidewater.sources.metric_topic import with_parsed
from tidewater.streaming.event_time import BatchTables
from tidewater.streaming.runner import batch_folder_sink, foreach_batch

KEYS = ["host_id", "metric_id"]
NOTICE = "partition_no int, msg_offset bigint, host_id bigint, metric_id bigint, metric_value double"
_FOLDED = f"{NOTICE}, sent_us bigint, held_back bigint"


def breaches(records: DataFrame, limits: DataFrame) -> DataFrame:
    """Messages with a value above the ``high_threshold`` of their metric, the first of equal payloads."""
    fields = (("host_id", "bigint"), ("metric_id", "bigint"), ("metric_value", "double"))
    finite = limits.select("metric_id", "high_threshold").filter("abs(high_threshold) < double('infinity')")
    high = lookup_join(with_parsed(records, fields).filter("good and host_id is not null"), finite, "metric_id", "inner"
                       ).filter("metric_value > high_threshold and metric_value < double('infinity')")
    place = F.struct("broker_time", "partition_no", "msg_offset")
    return high.groupBy(F.sha2("payload", 256).alias("digest"), *KEYS, "metric_value").agg(F.min(place).alias("place")).select(
        "digest", "place.partition_no", "place.msg_offset", *KEYS, "metric_value",
        F.unix_micros("place.broker_time").alias("sent_us"))


def _hold_back(period_us: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Choose the notices among sorted breaches, going from notice to notice by binary search.

    A key's last notice, if any, comes first and without a topic position. It is given again at
    the end as it then stands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, last, held = None, None, 0

        def standing() -> list[tuple]:
            return [] if key is None else [(None, None, *key, None, last, held)]

        for batch in batches:
            if not batch.num_rows:
                continue
            host, metric, sent = (batch.column(c).to_numpy() for c in (*KEYS, "sent_us"))
            offset, value, part, before = (batch.column(c) for c in ("msg_offset", "metric_value", "partition_no", "held_back"))
            starts = np.flatnonzero((host[1:] != host[:-1]) | (metric[1:] != metric[:-1])) + 1
            out = []
            for at, end in zip([0, *starts], [*starts, len(host)]):
                if key != (host[at], metric[at]):
                    out += standing()
                    key, last, held = (host[at], metric[at]), None, 0
                if not offset[at].is_valid:
                    last, held, at = sent[at], before[at].as_py(), at + 1
                while at < end:
                    due = at if last is None else at + np.searchsorted(sent[at:end], last + period_us)
                    held += int(due - at)
                    if due < end:
                        out.append((part[due].as_py(), offset[due].as_py(), *key, value[due].as_py(), sent[due], held))
                        last, held = sent[due], 0
                    at = due + 1
            yield _rows(out)
        yield _rows(standing())

    return run


def _rows(out: list[tuple]) -> pa.RecordBatch:
    names = [f.split()[0] for f in _FOLDED.split(", ")]
    types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * len(names), types)], names)


def send_notices(records: DataFrame, limits: DataFrame, out: str, checkpoint: str, period_s: int = 1800,
                 send: Callable[[DataFrame, int], None] | None = None, trigger: dict | None = None
                 ) -> StreamingQuery | None:
    """Write the notices of a stream of topic ``records`` to the table ``out/notices``, and each as a JSON message.

    ``send(messages, batch_id)`` takes the messages, such as ``sinks.topic.publish`` for Kafka; by
    default they become text files under ``out/messages``. With a ``trigger`` the query runs
    until it is stopped and is returned; else it ends when caught up.
    """
    tables = BatchTables(records.sparkSession, out)
    send = send or batch_folder_sink(f"{out}/messages", "text")

    def step(batch: DataFrame, number: int) -> None:
        found = breaches(batch, limits)
        if number:
            known = tables.all("breaches").filter(F.col("batch_id") < number).select("digest")
            found = found.join(known, "digest", "left_anti")
        new = tables.write(found, "breaches", number).drop("digest").withColumn("held_back", F.lit(None).cast("bigint"))
        rows = new.unionByName(tables.read(new, "standing", number - 1))
        # The last notice has no position, so it stands before the new breaches.
        order = [*KEYS, F.col("msg_offset").isNotNull(), "sent_us", "partition_no", "msg_offset"]
        folded = tables.write(rows.repartition(*KEYS).sortWithinPartitions(*order).mapInArrow(
            _hold_back(period_s * 1_000_000), _FOLDED), "folded", number)
        tables.write(folded.filter("msg_offset is null"), "standing", number)
        notices = tables.write(folded.filter("msg_offset is not null").withColumn(
            "sent_at", F.timestamp_micros("sent_us")).select(
            "partition_no", "msg_offset", *KEYS, "metric_value", "sent_at", "held_back"), "notices", number)
        send(notices.select(F.to_json(F.struct("*")).alias("value")), number)

    return foreach_batch(records, step, checkpoint, trigger=trigger)
