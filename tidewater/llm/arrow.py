"""Small helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute

BATCH_BYTES = 8 * 1024 * 1024


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = BATCH_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the bytes of its text or binary ``column`` reach ``max_bytes``.

    Spark bounds batches by rows only, so a batch of long texts may be large; what
    a task computes from one slice stays proportional to ``max_bytes`` (or to one
    text, when that is longer).
    """
    start = size = 0
    lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
    for i, n in enumerate(lengths):
        if size and size + n > max_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield batch.slice(start)


def record_batch(columns: Sequence, names: Sequence[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=list(names))
