"""Small landed files for stream tests, written with the tables' Arrow types."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
TS = pa.timestamp("us", tz="UTC")

ENVELOPE_ARROW = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", TS),
        ("timestampType", pa.int32()),
    ]
)

SUBMISSION_ARROW = pa.schema(
    [
        ("id", pa.string()),
        ("title", pa.string()),
        ("author", pa.struct([("name", pa.string())])),
        ("score", pa.int32()),
        ("num_comments", pa.int32()),
        ("subreddit", pa.struct([("display_name", pa.string())])),
        ("created_utc", TS),
        ("over_18", pa.bool_()),
        ("selftext", pa.string()),
        ("fetched_at", TS),
    ]
)


def t(minutes: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=minutes)


def land(folder: str, name: str, rows: list[dict], schema: pa.Schema, mtime: int) -> str:
    """Write rows as one Parquet file and give it an arrival (modification) time."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    os.utime(path, (mtime, mtime))
    return path


def message(offset: int, payload: bytes | None, topic: str = "reddit", partition: int = 0, minutes: float = 0) -> dict:
    return {
        "key": None,
        "value": payload,
        "topic": topic,
        "partition": partition,
        "offset": offset,
        "timestamp": t(minutes),
        "timestampType": 0,
    }


def submission(pid: str, fetched: float, community: str = "HarborLights", score: int = 1, title: str | None = None,
               author: str | None = "user_1", created: float = 0.0) -> dict:
    return {
        "id": pid,
        "title": title if title is not None else f"title of {pid}",
        "author": None if author is None else {"name": author},
        "score": score,
        "num_comments": 0,
        "subreddit": {"display_name": community},
        "created_utc": t(created),
        "over_18": False,
        "selftext": "",
        "fetched_at": t(fetched),
    }
