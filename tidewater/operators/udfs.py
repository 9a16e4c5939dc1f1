"""User functions: scalar, table, aggregate, table-aggregate and per-task mapping.

Every concrete function ships as a native expression (fast, code-generated) and
is also registered for SQL. Python runs only where user code must: the
accumulator protocol and the per-task setup/teardown mapper. Both run
vectorised over Arrow batches, and the accumulator pre-aggregates inside each
task, so only one partial state per group and task is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import java_split
from tidewater.operators.batches import split_last_group

# --- scalar: string hash times a factor ------------------------------------------

_HASH_SQL = (
    "CASE WHEN {s} IS NULL THEN NULL ELSE CAST("
    "CASE WHEN {h} >= 2147483648 THEN {h} - 4294967296 ELSE {h} END AS INT) END")
_HASH_FOLD = (
    "pmod(aggregate(regexp_extract_all(hex(encode({s}, 'UTF-16BE')), '([0-9A-F]{{4}})', 1), "
    "0L, (acc, u) -> pmod(acc * 31 + CAST(conv(u, 16, 10) AS BIGINT), 4294967296L)) * {f}L, "
    "4294967296L)")


def hash_code_sql(arg: str, factor: int = 13) -> str:
    """SQL text of ``arg.hashCode() * factor`` wrapped to a signed 32-bit int."""
    fold = _HASH_FOLD.format(s=arg, f=factor % 4294967296)
    return _HASH_SQL.format(s=arg, h=fold)


def register_hash_code(spark: SparkSession, name: str = "hash_code", factor: int = 13) -> None:
    """Register ``name(s STRING) -> INT`` as a SQL function (runs natively)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
              f"RETURN {hash_code_sql('s', factor)}")


# --- table function: split an id into word and numeric suffix -------------------------

INT_PATTERN = r"^[+-]?[0-9]+\z"


def split_id(id_col: Column, sep: str = "_") -> tuple[Column, Column]:
    """``(word, length)`` of an id: the first piece and the second piece as a 32-bit
    int. ``length`` is null when there is no such second piece."""
    pieces = java_split(id_col, sep)
    second = F.get(pieces, 1)
    number = F.when((F.size(pieces) >= 2) & second.rlike(INT_PATTERN), second.try_cast("int"))
    return F.get(pieces, 0), number


def split_id_lateral(df: DataFrame, id_col: str = "id", sep: str = "_") -> DataFrame:
    """Inner lateral join of each row with the one-row table of its split id; rows
    whose id does not split into a word and an int yield nothing."""
    word, number = split_id(F.col(id_col), sep)
    return (df.withColumn("word", word).withColumn("length", number)
            .filter(F.col("length").isNotNull()))


def register_split_id(spark: SparkSession, name: str = "split_id", sep: str = "_") -> None:
    """Register ``name(id STRING)`` as a SQL table function for ``LATERAL`` use."""
    quoted = sep.replace("\\", "\\\\").replace("'", "\\'")
    pieces = f"split(regexp_replace(id, concat('(?:', '\\\\Q{quoted}\\\\E', ')+$'), ''), '\\\\Q{quoted}\\\\E', -1)"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(id STRING)
        RETURNS TABLE (word STRING, length INT)
        RETURN SELECT get({pieces}, 0) AS word, try_cast(get({pieces}, 1) AS INT) AS length
        WHERE id <> '' AND size({pieces}) >= 2 AND get({pieces}, 1) RLIKE r'{INT_PATTERN}'
          AND try_cast(get({pieces}, 1) AS INT) IS NOT NULL""")


# --- aggregate: mean from a (sum, count) accumulator -----------------------------------

def avg_temp(c: str) -> Column:
    """Mean of the non-null values from a sum-and-count accumulator; NaN propagates.

    Sum and count are partial aggregates, merged after the shuffle."""
    return F.sum(F.col(c)) / F.count(F.col(c))


def register_avg_temp(spark: SparkSession, name: str = "avgTemp") -> None:
    """Register ``name(double) -> double`` as a SQL aggregate function.

    The name stands for Spark's own mean in this session, so groups of any size are
    aggregated before the shuffle and no value is sent to Python.
    """
    registry = spark._jsparkSession.sessionState().functionRegistry()
    identifier = spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier
    mean = identifier("avg")
    registry.registerFunction(identifier(name), registry.lookupFunction(mean).get(),
                              registry.lookupFunctionBuilder(mean).get())


# --- user accumulators: create, add, merge, result ----------------------------------------

class Accumulator:
    """A mergeable aggregate written by the user, over Arrow tables.

    States are rows of a table: the group keys plus the state columns.
    ``create`` gives the state of an empty group; ``add`` folds a batch of rows
    into one state row per group; ``merge`` combines several state rows of the
    same groups into one each; ``result`` turns state rows into result values.
    All of them are vectorised over many groups at once, and merging is
    order-independent.
    """

    def create(self) -> dict[str, Any]:
        raise NotImplementedError

    def add(self, rows: pa.Table, keys: list[str]) -> pa.Table:
        raise NotImplementedError

    def merge(self, states: pa.Table, keys: list[str]) -> pa.Table:
        raise NotImplementedError

    def result(self, states: pa.Table) -> pa.Array:
        raise NotImplementedError


class MeanAccumulator(Accumulator):
    """Mean of one column from a (sum, count) state: nulls skipped, NaN
    propagates, null when a group has no values."""

    def __init__(self, column: str):
        self.column = column

    def create(self):
        return {"s": 0.0, "c": 0}

    def add(self, rows, keys):
        out = rows.group_by(keys, use_threads=False).aggregate(
            [(self.column, "sum"), (self.column, "count")])
        names = {f"{self.column}_sum": "s", f"{self.column}_count": "c"}
        return out.rename_columns([names.get(n, n) for n in out.column_names])

    def merge(self, states, keys):
        out = states.group_by(keys, use_threads=False).aggregate([("s", "sum"), ("c", "sum")])
        return out.rename_columns([{"s_sum": "s", "c_sum": "c"}.get(n, n) for n in out.column_names])

    def result(self, states):
        s = pc.fill_null(states.column("s"), 0.0)
        c = states.column("c")
        return pc.if_else(pc.greater(c, 0), pc.divide(s, pc.cast(c, pa.float64())),
                          pa.scalar(None, pa.float64()))


def accumulate(df: DataFrame, keys: Sequence[str], acc: Accumulator, result_type: str,
               result_name: str = "result", max_states: int = 1 << 16) -> DataFrame:
    """Aggregate ``df`` per ``keys`` with a user accumulator.

    Each task folds its rows into state rows (``add``, ``merge``). Only these are
    shuffled, by key, and sorted, so that the next task merges the states of a group as
    they come in and finishes it (``result``) before it turns to later ones.

    A task holds about ``max_states`` state rows and one batch, however many groups
    there are and however many states a group has: with more groups than that, the
    first pass hands on what it has and starts anew.
    """
    keys = list(keys)
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in
                        [df.schema[k] for k in keys])
    empty = acc.create()
    columns = [*keys, *empty]
    state_ddl = ", ".join(f"`{n}` {_ddl_of(v)}" for n, v in empty.items())

    def merged(states: list[pa.Table]) -> pa.Table:
        return acc.merge(pa.concat_tables(states), keys).select(columns).cast(states[0].schema)

    def fold(batches):
        held, size = [], 0
        for b in batches:
            if not b.num_rows:
                continue
            held.append(acc.add(pa.Table.from_batches([b]), keys).select(columns))
            size += held[-1].num_rows
            if size >= max_states:
                held = [merged(held)]
                size = held[0].num_rows
                if 2 * size > max_states:
                    yield from held[0].to_batches()
                    held, size = [], 0
        if held:
            yield from merged(held).to_batches()

    def results(states: pa.Table) -> list[pa.RecordBatch]:
        return pa.table([*[states.column(k) for k in keys], acc.result(states)],
                        names=[*keys, result_name]).to_batches()

    def finish(batches):
        held, size = [], 0
        for b in batches:
            if not b.num_rows:
                continue
            held.append(pa.Table.from_batches([b]))
            size += b.num_rows
            if size >= max_states:
                whole, last = split_last_group(pa.concat_tables(held), keys)
                if whole.num_rows:
                    yield from results(merged([whole]))
                held = [merged([last])]
                size = held[0].num_rows
        if held:
            yield from results(merged(held))

    partial = df.select(*keys, *[c for c in df.columns if c not in keys]).mapInArrow(
        fold, f"{key_ddl}, {state_ddl}")
    return partial.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        finish, f"{key_ddl}, `{result_name}` {result_type}")


def _ddl_of(value: Any) -> str:
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint"
    if isinstance(value, float):
        return "double"
    return "string"


# --- table aggregate: several rows per group ---------------------------------------------

def top_n_per_group(df: DataFrame, key: str, value: str, n: int = 2) -> DataFrame:
    """Per group, its ``n`` largest values with their rank (1 = largest).

    The rank filter lets Spark keep only ``n`` rows per group in each task before
    the shuffle, so a large group costs no more than a small one.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).desc_nulls_last())
    return (df.filter(F.col(value).isNotNull())
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select(key, "rank", value))


def group_table_function(df: DataFrame, keys: Sequence[str],
                         func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply a user function to each group's rows (an Arrow table), returning any
    number of rows. Each group is processed whole by one task."""
    return df.groupBy(*keys).applyInArrow(func, schema)


# --- per-task setup and teardown -----------------------------------------------------------

def map_with_setup(df: DataFrame, setup: Callable[[], Any],
                   process: Callable[[Any, pa.RecordBatch], pa.RecordBatch],
                   schema: str, teardown: Callable[[Any], None] | None = None) -> DataFrame:
    """Run ``process(resource, batch)`` over every Arrow batch of a task, with one
    ``setup()`` before the task's first batch and ``teardown(resource)`` after its
    last, even when processing fails (one parser or connection per task)."""

    def run(batches):
        resource = setup()
        try:
            for batch in batches:
                yield process(resource, batch)
        finally:
            if teardown is not None:
                teardown(resource)

    return df.mapInArrow(run, schema)
