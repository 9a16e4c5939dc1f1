"""Repeated application of a table transform, cutting lineage as it goes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidewater.session import shared_dir


def iterate(df: DataFrame, step: Callable[[DataFrame], DataFrame], times: int,
            checkpoint_every: int = 5) -> DataFrame:
    """Feed ``df`` through ``step`` ``times`` times; each output is the next input.

    Every ``checkpoint_every`` steps the intermediate table is written to the
    session's shared checkpoint folder, so the plan stays short and a lost
    executor recomputes from the last written step, not from the start.
    """
    shared_dir(df.sparkSession)
    current = df
    for i in range(1, times + 1):
        current = step(current)
        if checkpoint_every and i % checkpoint_every == 0 and i < times:
            current = current.checkpoint(eager=True)
    return current
