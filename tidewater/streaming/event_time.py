"""Event time on a stream without losing late rows.

Spark drops rows behind the watermark before a stateful operator sees them. Here each
micro-batch is divided by an explicit watermark, the largest event time so far less a
delay that the caller states:

* *late* rows, at or below the watermark that earlier batches left, are stored apart;
* *due* rows, which the new watermark has passed, are handed on in event-time order;
* *waiting* rows are kept for later batches, and handed on when the input ends.

What one batch leaves for the next lies in folders named after the batch, so a batch that
is repeated after a failure replaces its first attempt, and a stopped job goes on from
its checkpoint.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.sequence import lookback

#: Rows whose arrival positions agree in their multiple of this arrived in one period.
PERIOD = 10 ** 12

Step = Callable[[DataFrame, int], None]


def feed_periods(rows: DataFrame, step: Step, checkpoint: str, order_col: str = "seq") -> int:
    """Run ``step(batch, number)`` on a stored table as it arrived: each period is one
    micro-batch, in ascending order. Returns the number of batches; an empty table is one.

    A streaming query numbers the batches and keeps its place in ``checkpoint``, so a run
    that was stopped goes on with the batch it had not finished. A batch reads only its own
    range of ``order_col``, which gets ``period`` beside it.
    """
    spark, order = rows.sparkSession, F.col(order_col)
    rows = rows.withColumn("period", F.floor(order / PERIOD).cast("bigint"))
    periods = [r["period"] for r in rows.select("period").distinct().orderBy("period").collect()] or [0]
    finished = threading.Event()

    def run(ticks: DataFrame, _: int) -> None:
        for number in sorted(r["value"] for r in ticks.collect()):
            if number < len(periods):
                first = periods[number] * PERIOD
                step(rows.filter((order >= first) & (order < first + PERIOD)), number)
            if number >= len(periods) - 1:
                finished.set()

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    query = ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run).start()
    while query.isActive and not finished.wait(0.05):
        pass
    if query.exception() is not None:
        raise query.exception()
    query.stop()
    return len(periods)


class BatchTables:
    """Tables under ``folder`` with one version for each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def write(self, df: DataFrame, name: str, number: int, *parts: str) -> DataFrame:
        df.write.mode("overwrite").partitionBy(*parts).parquet(f"{self.folder}/{name}/batch_id={number}")
        return self.read(df, name, number)

    def read(self, like: DataFrame, name: str, number: int) -> DataFrame:
        """A batch's version, empty before the first one; ``like`` gives the columns."""
        if number < 0:
            return like.limit(0)
        return self.spark.read.schema(like.schema).parquet(f"{self.folder}/{name}/batch_id={number}")

    def all(self, name: str) -> DataFrame:
        """All versions, with ``batch_id``."""
        return self.spark.read.parquet(f"{self.folder}/{name}")


class Arrivals(BatchTables):
    """Rows of a stream that wait until the watermark passes their ``time_col``.

    Rows without a time count as late. The delay has the unit of the time.
    """

    def __init__(self, spark: SparkSession, folder: str, time_col: str, delay: int):
        super().__init__(spark, folder)
        self.time_col, self.delay = time_col, delay
        self.newest: dict[int, int | None] = {-1: None}

    def watermark(self, number: int) -> int | None:
        """The watermark after a batch; None as long as no row had a time."""
        if number not in self.newest:  # after a restart
            earlier = self.all("arrivals").filter(F.col("batch_id") <= number)
            self.newest[number] = earlier.agg(F.max(self.time_col)).first()[0]
        newest = self.newest[number]
        return None if newest is None else newest - self.delay

    def admit(self, batch: DataFrame, number: int) -> tuple[DataFrame, int | None]:
        """The rows that became due with this batch, and the watermark after it.

        The batch is read once: its newest time is noted while it is stored, and the new
        watermark divides the stored rows when they are read."""
        time, before = F.col(self.time_col), self.watermark(number - 1)
        late = time.isNull() | F.coalesce(time <= F.lit(before), F.lit(False))
        new = batch.withColumn("state", F.when(late, "late").otherwise("in time"))
        waiting = self.rest(batch, number - 1).withColumn("state", F.lit("in time"))
        stored = Observation()
        rows = self.write(new.unionByName(waiting).observe(stored, F.max(time).alias("newest")), "arrivals", number, "state")
        known = [t for t in (self.newest[number - 1], stored.get["newest"]) if t is not None]
        self.newest[number] = max(known, default=None)
        after = self.watermark(number)
        return rows.filter("state = 'in time'").drop("state").filter(time <= F.lit(after)), after

    def rest(self, like: DataFrame, number: int) -> DataFrame:
        """What still waits after a batch."""
        rows = self.read(like.withColumn("state", F.lit("")), "arrivals", number)
        return rows.filter("state = 'in time'").drop("state").filter(F.col(self.time_col) > F.lit(self.watermark(number)))

    def late(self, like: DataFrame) -> DataFrame:
        """All late rows, with the columns of ``like``."""
        rows = self.spark.read.schema(like.withColumn("state", F.lit("")).schema).parquet(f"{self.folder}/arrivals")
        return rows.filter("state = 'late'").select(like.columns)


class LastRowsSummary:
    """Per key, count and sum of ``value_col`` over each row and the ``size - 1`` before it in
    event time. Rows go to the table ``released`` when the watermark passes them; late ones are
    in ``arrivals.late``."""

    def __init__(self, arrivals: Arrivals, key_col: str, value_col: str, order_col: str = "seq", size: int = 3):
        self.arrivals, self.key, self.value, self.size = arrivals, key_col, value_col, size
        self.order = [arrivals.time_col, order_col]

    def columns(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.key, *self.order, self.value)

    def step(self, batch: DataFrame, number: int) -> None:
        self.release(*self.arrivals.admit(self.columns(batch), number), number)

    def close(self, rows: DataFrame, number: int) -> None:
        """Give what waits after the last of ``number`` batches of ``rows``."""
        self.release(self.arrivals.rest(self.columns(rows), number - 1), None, number)

    def release(self, due: DataFrame, watermark: int | None, number: int) -> None:
        def frame(w):
            rows = w.rowsBetween(1 - self.size, 0)
            return {"cnt": F.count(F.lit(1)).over(rows), "sum_value": F.sum(self.value).over(rows),
                    "latest": F.lead(F.lit(True), self.size - 1).over(w).isNull()}

        due = due.withColumn("released_at", F.lit(watermark).cast("bigint"))
        earlier = self.arrivals.read(due, "last_rows", number - 1)
        rows = due.withColumn("earlier", F.lit(False)).unionByName(earlier.withColumn("earlier", F.lit(True)))
        summed = lookback(rows, [self.key], self.order, self.size - 1, frame).filter("not earlier").drop("earlier")
        # Only the latest rows of a key keep their value: later frames may reach back to them.
        released = self.arrivals.write(summed.withColumn(self.value, F.when(F.col("latest"), F.col(self.value))), "released", number)
        latest = Window.partitionBy(self.key).orderBy(*(F.desc(c) for c in self.order))
        last = released.filter("latest").select(due.columns).unionByName(earlier).withColumn(
            "rank", F.row_number().over(latest)).filter(F.col("rank") < self.size).drop("rank")
        self.arrivals.write(last, "last_rows", number)


class RisingAlerts:
    """Alerts for values that rise and don't fall for ``interval``, in the table ``alerts``.

    Each key has its last value and at most one deadline, which are kept from batch to batch.
    A deadline fires when the watermark passes it."""

    def __init__(self, arrivals: Arrivals, key_col: str, value_col: str, interval: int, order_col: str = "seq"):
        self.arrivals, self.interval = arrivals, interval
        self.names = {"key": key_col, "time": arrivals.time_col, "position": order_col, "value": value_col}

    def step(self, batch: DataFrame, number: int) -> None:
        self.release(*self.arrivals.admit(batch.select(*self.names.values()), number), number)

    def close(self, rows: DataFrame, number: int) -> None:
        """Fire what is left after the last of ``number`` batches of ``rows``."""
        self.release(self.arrivals.rest(rows.select(*self.names.values()), number - 1), None, number)

    def release(self, due: DataFrame, watermark: int | None, number: int) -> None:
        rows = due.select(*(F.col(c).alias(n) for n, c in self.names.items()), F.lit(None).cast("bigint").alias("deadline"))
        columns = ["key", "value", "deadline"]
        last = self.arrivals.read(rows.select(*columns), "timers", number - 1).select(
            "key", F.lit(None).cast("bigint").alias("time"), F.lit(None).cast("bigint").alias("position"), "value", "deadline")
        # What is known of a key stands before its new rows.
        order = ["key", F.col("time").asc_nulls_first(), "position"]
        folded = rows.unionByName(last).repartition("key").sortWithinPartitions(*order).mapInArrow(
            _fold(self.interval, watermark), f"key {rows.schema['key'].dataType.simpleString()}, "
            "value double, deadline bigint, fired boolean")
        found = self.arrivals.write(folded, "folded", number)
        self.arrivals.write(found.filter("not fired").select(*columns), "timers", number)
        self.arrivals.write(found.filter("fired").select("key", F.col("deadline").alias("alert_time"), F.lit(watermark).cast(
            "bigint").alias("fired_at")), "alerts", number)


def _fold(interval: int, watermark: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fold the sorted rows of each key; give the alerts and what is known of the key afterwards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, last, deadline, out = None, None, None, []

        def close() -> None:
            nonlocal deadline
            if deadline is not None and (watermark is None or deadline <= watermark):
                out.append((key, None, deadline, True))
                deadline = None
            out.append((key, last, deadline, False))

        started = False
        for batch in batches:
            for k, time, value, known in zip(*(batch.column(c).to_pylist() for c in ("key", "time", "value", "deadline"))):
                if not started or k != key:
                    if started:
                        close()
                    started, key, last, deadline = True, k, None, None
                if time is None:
                    last, deadline = value, known
                    continue
                if deadline is not None and deadline < time:
                    out.append((key, None, deadline, True))
                    deadline = None
                if last is None or value > last:
                    deadline = time + interval if deadline is None else deadline
                elif value < last:
                    deadline = None
                last = value
            yield _rows(batch, out)
        if started:
            close()
            yield _rows(batch, out)

    return run


def _rows(like: pa.RecordBatch, out: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*out)) or [[]] * 4
    types = (like.column("key").type, pa.float64(), pa.int64(), pa.bool_())
    out.clear()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      names=["key", "value", "deadline", "fired"])


class UpdatedAverages(BatchTables):
    """Per key, the number of rows and the mean value so far, in the table ``totals``. Rows
    that the batch changed are marked ``updated``."""

    def step(self, batch: DataFrame, number: int) -> None:
        new = batch.groupBy("id").agg(
            F.max("period").alias("period"), F.count("*").alias("cnt"), F.count("temperature").alias("known"),
            F.sum("temperature").alias("total"), F.lit(True).alias("updated"))
        earlier = self.read(new, "totals", number - 1).withColumn("updated", F.lit(False))
        self.write(new.unionByName(earlier).groupBy("id").agg(
            F.max("period").alias("period"), F.sum("cnt").alias("cnt"), F.sum("known").alias("known"),
            F.sum("total").alias("total"), F.max("updated").alias("updated")), "totals", number)

    def updates(self) -> DataFrame:
        return self.all("totals").filter("updated").select(
            "period", "id", "cnt", F.try_divide("total", "known").alias("avg_temp"))
