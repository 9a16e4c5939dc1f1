"""Small landed-table folders built by tests."""

from __future__ import annotations

import tempfile

from tidewater.sources.tables import TABLE_SCHEMAS

METRIC_DEFAULTS = dict(endpoint_id=1, metric_id=1, collect_time=0, agent="a", aggregate="true",
                       metric_value_str=None)


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each ``name: rows`` as ``name.parquet`` under a fresh folder."""
    root = tempfile.mkdtemp(prefix="tidewater-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def metric_rows(values, host_id=7, start_time=1_000_000, step_ms=1, **overrides):
    """host_metrics rows for one host: seq 1.., upload_time rising by ``step_ms``."""
    fields = {**METRIC_DEFAULTS, **overrides}
    return [(i + 1, host_id, fields["endpoint_id"], fields["metric_id"], v, fields["collect_time"],
             fields["agent"], fields["aggregate"], start_time + i * step_ms, fields["metric_value_str"])
            for i, v in enumerate(values)]


# Six sample readings (id, epoch seconds, temperature); seq is the line number.
SIX_READINGS = [
    (1, "sensor_1", 1547718199, 35.8),
    (2, "sensor_6", 1547718201, 15.7),
    (3, "sensor_7", 1547718202, 6.7),
    (4, "sensor_10", 1547718205, 38.1),
    (5, "sensor_1", 1547718234, 36.8),
    (6, "sensor_10", 1547718534, 40.1),
]


# Six sample text lines, each "hello" and a second word.
HELLO_LINES = ["hello world", "hello flink", "hello spark", "hello scala", "hello redis", "hello kafka"]
