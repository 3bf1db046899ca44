"""Streaming reports over many arrivals equal those over one, however late rows land."""

import pyarrow as pa
import pytest

from postflow.plans import streams
from tests.helpers import ENVELOPE_ARROW, SUBMISSION_ARROW, TS, land, message, submission, t

SENDS = pa.schema([("send_id", pa.int64()), ("post_id", pa.string()), ("topic", pa.string()), ("value", pa.binary()), ("sent_at", TS)])
DAY = 24 * 60


def _tables(folder, n_files):
    """Ten rows a table, of which every third lands when newer ones are 20 days ahead."""
    minutes = [n if n % 3 == 2 else 20 * DAY + n for n in range(10)]
    rows = {
        "messages": ([message(n, b"payload %d" % n, minutes=m + 5) for n, m in enumerate(minutes)], ENVELOPE_ARROW),
        "send_log": (
            [{"send_id": n, "post_id": f"p{n}", "topic": "reddit", "value": b"payload %d" % n, "sent_at": t(m)} for n, m in enumerate(minutes)][::-1],
            SENDS,
        ),
        "submissions": ([submission(f"p{n % 7}", 30 * DAY + n, created=minutes[n % 7]) for n in range(10)], SUBMISSION_ARROW),
    }
    for name, (found, schema) in rows.items():
        size = len(found) // n_files
        for n in range(n_files):
            land(f"{folder}/{name}.parquet", f"{n}.parquet", found[n * size : (n + 1) * size], schema, 1_700_000_000 + n)


@pytest.mark.parametrize("job", ["hourly", "throughput", "latency"])
def test_ten_files_give_the_result_of_one(spark, tmp_path, job):
    found = []
    for n_files in (1, 10):
        folder = f"{tmp_path}/{n_files}"
        _tables(folder, n_files)
        if job == "hourly":
            result = streams.hourly_counts(spark, f"{folder}/submissions.parquet", f"{folder}/run", files_per_batch=1)
        elif job == "throughput":
            result = streams.topic_throughput_per_minute(spark, folder, files_per_batch=1)
        else:
            result = streams.delivery_latency(spark, folder, files_per_batch=1)
        found.append(sorted(map(tuple, result.collect())))
    assert found[0] == found[1]
    assert len(found[0]) == {"hourly": 2, "throughput": 10, "latency": 10}[job]
