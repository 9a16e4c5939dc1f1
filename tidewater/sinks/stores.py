"""Key-value hash and search-index sinks with caller-supplied clients.

The caller passes a factory that builds one client per task (for example a
Redis or Elasticsearch client with the caller's settings). Each task sends its
rows in batches and closes the client, even when sending fails. Writes are keyed
(hash field, document id), so replaying input overwrites instead of adding.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _close(client: Any) -> None:
    close = getattr(client, "close", None)
    if callable(close):
        close()


def write_hash(df: DataFrame, client_factory: Callable[[], Any], hash_col: str = "hash",
               field_col: str = "field", value_col: str = "value", batch_size: int = 1000) -> None:
    """``HSET hash field value`` for every row; clients need ``hset_many(hash, mapping)``."""

    def send(rows):
        client = client_factory()
        try:
            pending: dict[str, dict[str, str]] = {}
            count = 0
            for row in rows:
                pending.setdefault(row[hash_col], {})[row[field_col]] = row[value_col]
                count += 1
                if count >= batch_size:
                    for name, mapping in pending.items():
                        client.hset_many(name, mapping)
                    pending, count = {}, 0
            for name, mapping in pending.items():
                client.hset_many(name, mapping)
        finally:
            _close(client)

    df.select(hash_col, field_col, value_col).foreachPartition(send)


def document_body(*fields: str):
    """JSON text of a search document with the given string fields."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]))


def index_documents(df: DataFrame, client_factory: Callable[[], Any], index: str,
                    doc_type: str | None = None, id_col: str | None = "doc_id",
                    body_cols: tuple[str, ...] = ("id", "temp", "ts"), batch_size: int = 500) -> None:
    """Send documents in bulk requests; clients need ``bulk(actions)`` taking a list
    of ``(action, document)`` pairs. With ``id_col`` a replay overwrites."""
    cols = ([id_col] if id_col else []) + list(body_cols)

    def send(rows):
        client = client_factory()
        try:
            actions = []
            for row in rows:
                meta = {"_index": index}
                if doc_type:
                    meta["_type"] = doc_type
                if id_col:
                    meta["_id"] = row[id_col]
                actions.append(({"index": meta}, {c: row[c] for c in body_cols}))
                if len(actions) >= batch_size:
                    client.bulk(actions)
                    actions = []
            if actions:
                client.bulk(actions)
        finally:
            _close(client)

    df.select(*cols).foreachPartition(send)


def bulk_lines(actions) -> str:
    """Newline-delimited JSON body of a bulk request."""
    return "".join(json.dumps(a) + "\n" + json.dumps(d) + "\n" for a, d in actions)
