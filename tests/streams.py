"""Helpers that replay landed tables as streams of files."""

from __future__ import annotations

import os
import tempfile
import time

import duckdb


def split_table(data_dir: str, name: str, order_col: str, n_files: int, root: str | None = None,
                first: int = 0, last: int | None = None) -> str:
    """Write files ``first..last-1`` of ``n_files`` order ranges of a table into
    ``root/<name>.parquet/`` with rising modification times."""
    root = root or tempfile.mkdtemp(prefix="tidewater-stream-")
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    src = os.path.join(data_dir, f"{name}.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT *, ntile({n_files}) OVER (ORDER BY {order_col}) - 1 AS part_ "
                f"FROM read_parquet('{src}')")
    for i in range(first, n_files if last is None else last):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        con.execute(f"COPY (SELECT * EXCLUDE (part_) FROM t WHERE part_ = {i} ORDER BY {order_col}) "
                    f"TO '{path}' (FORMAT parquet)")
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
    return root


def write_gateway_files(data_dir: str, root: str, files: list[str] | None = None) -> list[str]:
    """Recreate the gateway CSV files of ``sensor_lines`` under ``root``."""
    con = duckdb.connect()
    rows = con.execute(f"SELECT file_name, line_no, line FROM read_parquet('{data_dir}/sensor_lines.parquet') "
                       "ORDER BY file_name, line_no").fetchall()
    by_file: dict[str, list[str]] = {}
    for name, _, line in rows:
        by_file.setdefault(name, []).append(line)
    names = sorted(by_file) if files is None else files
    for i, name in enumerate(names):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(by_file[name]) + "\n")
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
    return sorted(by_file)
