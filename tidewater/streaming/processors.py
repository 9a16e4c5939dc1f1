"""Keyed state processors for per-record streaming results.

Built-in streaming aggregates emit once per trigger; running counts, alerts and
changelogs must emit once per input row. ``OrderedFold`` is one processor for
all of them: per key and micro-batch it sorts the new rows by the caller's
order, folds them into the saved accumulator (value state) and emits rows. With
batches that respect the order, the result equals the batch form and does not
depend on how the stream was cut into batches.

Processors run under ``transformWithState`` with time mode ``None`` (late rows
are kept, as the batch forms keep them); the state survives restarts through
the query's checkpoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor, StatefulProcessorHandle, TimerValues,
)

Step = Callable[[tuple, tuple, Row], tuple[tuple, list[dict[str, Any]]]]


class OrderedFold(StatefulProcessor):
    """Fold each key's rows, in ``order`` order, through ``step``.

    ``step(acc, key, row) -> (acc, rows_to_emit)``; ``acc`` is a tuple matching
    ``state_schema`` and starts as ``initial``.
    """

    def __init__(self, state_schema: str, initial: tuple, step: Step, order: Sequence[str]):
        self.state_schema = state_schema
        self.initial = initial
        self.step = step
        self.order = list(order)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", self.state_schema)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        acc = tuple(self.acc.get()) if self.acc.exists() else self.initial
        out = []
        for row in sorted(rows, key=lambda r: tuple(r[c] for c in self.order)):
            acc, emitted = self.step(acc, key, row)
            out.extend(emitted)
        self.acc.update(acc)
        for o in out:
            yield Row(**o)

    def close(self) -> None:
        pass


def fold_stream(df: DataFrame, keys: Sequence[str], order: Sequence[str], state_schema: str,
                initial: tuple, step: Step, output_schema: str) -> DataFrame:
    """Apply an ``OrderedFold`` per key to a streaming (or batch) frame."""
    return df.groupBy(*keys).transformWithState(
        OrderedFold(state_schema, initial, step, order), output_schema, "Append", "None")


# --- fold steps -------------------------------------------------------------------------

def _nan_max(a, b):
    """Maximum where NaN counts as larger than every number and null is skipped."""
    if a is None:
        return b
    if b is None:
        return a
    if math.isnan(a) or math.isnan(b):
        return math.nan
    return max(a, b)


def running_count_step(key_name: str, order_cols: Sequence[str]) -> Step:
    """Emit ``(order..., key, n)`` with n = 1, 2, 3 per key."""
    def step(acc, key, row):
        n = acc[0] + 1
        return (n,), [{**{c: row[c] for c in order_cols}, key_name: key[0], "n": n}]
    return step


def word_count_step() -> Step:
    def step(acc, key, row):
        n = acc[0] + 1
        return (n,), [{"line_id": row["line_id"], "pos": row["pos"], "word": key[0], "cnt": n}]
    return step


def jump_step(threshold: float) -> Step:
    """Alert when |current - previous| >= threshold; NaN never alerts."""
    def step(acc, key, row):
        prev, cur = acc[0], row["metric_value"]
        emitted = []
        if prev is not None:
            diff = abs(cur - prev)
            if not math.isnan(diff) and diff >= threshold:
                emitted.append({"seq": row["seq"], "host": str(key[0]), "previous": prev, "current": cur})
        return (cur,), emitted
    return step


def running_max_step() -> Step:
    """Running max of timestamp and, separately, of temperature."""
    def step(acc, key, row):
        ts = _nan_max(acc[0], row["timestamp"])
        temp = _nan_max(acc[1], row["temperature"])
        return (ts, temp), [{"seq": row["seq"], "id": key[0], "timestamp": ts, "temperature": temp}]
    return step


def running_max_first_step() -> Step:
    """Running max temperature; the timestamp stays that of the key's first row."""
    def step(acc, key, row):
        first_ts = row["timestamp"] if acc[1] is None else acc[0]
        temp = _nan_max(acc[2], row["temperature"])
        return (first_ts, True, temp), [{"seq": row["seq"], "id": key[0], "timestamp": first_ts,
                                         "temperature": temp}]
    return step


def count_window_step(size: int, slide: int) -> Step:
    """Every ``slide``-th row, the mean of the last up to ``size`` values."""
    def step(acc, key, row):
        n, recent = acc[0] + 1, list(acc[1] or []) + [row["metric_value"]]
        recent = recent[-size:]
        emitted = []
        if n % slide == 0:
            emitted.append({"seq": row["seq"], "host_id": key[0], "n_rows": min(n, size),
                            "avg_value": sum(recent) / len(recent)})
        return (n, recent), emitted
    return step


def retract_step() -> Step:
    """Per reading: retract the previous (count, mean) and add the new one."""
    def step(acc, key, row):
        k, n, s = acc
        t = row["temperature"]
        prev = (k, None if n == 0 else s / n)
        k += 1
        if t is not None:
            n, s = n + 1, (t if s is None else s + t)
        new = (k, None if n == 0 else s / n)
        emitted = []
        if k > 1:
            emitted.append({"id": key[0], "step": k, "is_add": False, "cnt": prev[0], "avg_temp": prev[1]})
        emitted.append({"id": key[0], "step": k, "is_add": True, "cnt": new[0], "avg_temp": new[1]})
        return (k, n, s), emitted
    return step


class KeyedCollections(StatefulProcessor):
    """Per key: a running row count and value sum (value state), the metric kinds
    in order of first appearance (list state) and rows per kind (map state).
    Emits the key's summary once per micro-batch in which it received rows."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState("totals", "n_rows long, value_sum double")
        self.kinds = handle.getListState("kinds", "metric_id long")
        self.counts = handle.getMapState("counts", "metric_id long", "n long")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        n_rows, value_sum = tuple(self.totals.get()) if self.totals.exists() else (0, None)
        batch_counts: dict[int, int] = {}
        for row in rows:
            n_rows += 1
            v = row["metric_value"]
            if v is not None and not math.isnan(v):
                value_sum = v if value_sum is None else value_sum + v
            batch_counts[row["metric_id"]] = batch_counts.get(row["metric_id"], 0) + 1
        for kind, n in batch_counts.items():
            if self.counts.containsKey((kind,)):
                self.counts.updateValue((kind,), (self.counts.getValue((kind,))[0] + n,))
            else:
                self.counts.updateValue((kind,), (n,))
                self.kinds.appendValue((kind,))
        self.totals.update((n_rows, value_sum))
        counts = {k[0]: v[0] for k, v in self.counts.iterator()}
        yield Row(host_id=key[0], n_rows=n_rows, value_sum=value_sum,
                  metric_ids=sorted(r[0] for r in self.kinds.get()), metric_counts=counts)

    def close(self) -> None:
        pass


class RunningCountInPandas(StatefulProcessor):
    """Number each key's rows 1, 2, 3 in ``order`` order, vectorised per micro-batch.

    The key's rows of a batch arrive as pandas frames; they are sorted once and
    numbered from the saved count, so no Python object is made per row.
    """

    def __init__(self, order: Sequence[str], out_cols: Sequence[str], count_col: str = "n"):
        self.order = list(order)
        self.out_cols = list(out_cols)
        self.count_col = count_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key: Any, rows, timerValues: TimerValues):
        import numpy as np
        import pandas as pd

        frames = [f for f in rows if len(f)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(self.order, kind="mergesort")
        start = int(self.count.get()[0]) if self.count.exists() else 0
        pdf[self.count_col] = np.arange(start + 1, start + 1 + len(pdf), dtype="int64")
        self.count.update((start + len(pdf),))
        yield pdf[self.out_cols]

    def close(self) -> None:
        pass


def count_stream(df: DataFrame, keys: Sequence[str], order: Sequence[str], out_cols: Sequence[str],
                 output_schema: str, count_col: str = "n") -> DataFrame:
    """Running count per key on a stream, one output row per input row."""
    return df.groupBy(*keys).transformWithStateInPandas(
        RunningCountInPandas(order, out_cols, count_col), output_schema, "Append", "None")
