"""The command-line runner writes each job's delivery."""

from __future__ import annotations

import os
import tempfile

from tidewater.__main__ import _jobs, main


def test_lists_every_job():
    jobs = _jobs()
    assert {"tumble_summary", "rising_temp_alert", "sensor_csv_ingest", "host_minute_rollup"} <= set(jobs)


def test_writes_routes_and_ingest_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="tidewater-cli-")
    assert main(["route_by_sensor", "--data", sf001, "--out", out]) == 0
    assert any(name.startswith("route=") for name in os.listdir(f"{out}/route_by_sensor"))
    assert main(["sensor_csv_ingest", "--data", sf001, "--out", out]) == 0
    good = spark.read.parquet(f"{out}/sensor_csv_ingest/readings").count()
    bad = spark.read.parquet(f"{out}/sensor_csv_ingest/quarantine").count()
    assert good + bad == spark.read.parquet(f"{sf001}/sensor_lines.parquet").count()


def test_writes_csv_text_and_split_outputs(spark, sf001):
    out = tempfile.mkdtemp(prefix="tidewater-cli-")
    for job in ("sensor6_csv_sink", "record_text_print", "low_temp_side_output", "metric_json_ingest",
                "host_minute_rollup"):
        assert main([job, "--data", sf001, "--out", out]) == 0
    assert spark.read.schema("id string, temp double").csv(f"{out}/sensor6_csv_sink").count() == \
        spark.read.parquet(f"{sf001}/sensor_readings.parquet").filter("id = 'sensor_6'").count()
    assert spark.read.text(f"{out}/record_text_print").first()[0].startswith("reduce> SensorReading{")
    assert {n.split("=")[0] for n in os.listdir(f"{out}/low_temp_side_output") if "=" in n} == {"output"}
    assert os.path.isdir(f"{out}/metric_json_ingest/quarantine")
    assert any(n.startswith("day=") for n in os.listdir(f"{out}/host_minute_rollup"))
