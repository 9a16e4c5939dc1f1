"""Run a job and write its result.

    python -m tidewater JOB --data DIR --out DIR [--master local[*]]
    python -m tidewater --list

Most jobs write parquet to ``OUT/JOB``. Jobs with a delivery of their own write
it: the minute rollup by UTC day (a rerun replaces those days), routed readings
to one folder per route, the sensor_6 selection as a declared-schema CSV table,
and the two ingests as typed and quarantine tables.
"""

from __future__ import annotations

import argparse
import sys

from tidewater.plans import (analytics, ingest, metrics, orders, sensor_history, sensors, streams, text, thresholds,
                             topic)
from tidewater.session import build_session
from tidewater.sinks import files

MODULES = (metrics, sensors, analytics, ingest, topic, text, orders, streams, thresholds, sensor_history)


def _jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "data_dir"):
                    jobs[name] = fn
    return jobs


def _write(spark, name: str, job, data_dir: str, out: str) -> None:
    target = f"{out.rstrip('/')}/{name}"
    if name == "host_minute_rollup":
        files.write_day_partitions(job(spark, data_dir), target, "minute_start")
    elif name in ("route_by_sensor", "high_low_split"):
        files.write_routes(job(spark, data_dir), target, "route")
    elif name == "low_temp_side_output":
        files.write_routes(job(spark, data_dir), target, "output")
    elif name == "sensor6_csv_sink":
        files.write_csv_table(job(spark, data_dir), target, sensors.SENSOR6_SINK_SCHEMA, mode="overwrite")
    elif name == "sensor_csv_ingest":
        job(spark, data_dir).write.mode("overwrite").parquet(f"{target}/readings")
        ingest.sensor_csv_quarantine(spark, data_dir).write.mode("overwrite").parquet(f"{target}/quarantine")
    elif name == "metric_json_ingest":
        job(spark, data_dir).write.mode("overwrite").parquet(f"{target}/metrics")
        topic.metric_json_quarantine(spark, data_dir).write.mode("overwrite").parquet(f"{target}/quarantine")
    elif name == "record_text_print":
        job(spark, data_dir).select("line").write.mode("overwrite").text(target)
    else:
        job(spark, data_dir).write.mode("overwrite").parquet(target)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder holding the landed tables")
    parser.add_argument("--out", help="folder for results")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data or not args.out:
        parser.error("give a known JOB, --data and --out")
    spark = build_session(master=args.master)
    _write(spark, args.job, jobs[args.job], args.data, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
