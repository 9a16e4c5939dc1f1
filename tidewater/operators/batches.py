"""Groups of sorted rows that run over several Arrow batches."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def split_last_group(rows: pa.Table, keys: Sequence[str]) -> tuple[pa.Table, pa.Table]:
    """Rows of all groups but the last one, and those of the last one.

    ``rows`` must be sorted by ``keys`` and not empty. More rows of the last group may
    follow in later batches; the other groups are complete. Nulls equal nulls.
    """
    different = np.zeros(rows.num_rows, bool)
    for key in keys:
        codes = rows[key].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        different |= codes != codes[-1]
    begin = int(np.flatnonzero(different)[-1]) + 1 if different.any() else 0
    return rows.slice(0, begin), rows.slice(begin)
