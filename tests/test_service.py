"""The continuous ingest command: it stores every message once, over restarts, and refuses incomplete targets."""

import json

import pytest

from postflow import service
from tests.helpers import ENVELOPE_ARROW, land, message


def _made_up(offset):
    return message(offset, json.dumps({"id": f"p{offset}", "title": "made up", "score": offset}).encode())


def test_restart_goes_on_where_the_last_run_stopped(spark, tmp_path):
    arguments = ["--checkpoint", f"{tmp_path}/checkpoint", "--topic-path", f"{tmp_path}/topic", "--collection-path", f"{tmp_path}/collection", "--once"]
    for n in range(2):
        land(f"{tmp_path}/topic", f"{n}.parquet", [_made_up(2 * n), _made_up(2 * n + 1)], ENVELOPE_ARROW, 1_700_000_000 + n)
        assert service.main(arguments) == 0
        stored = sorted(r.id for r in spark.read.parquet(f"{tmp_path}/collection").collect())
        assert stored == [f"p{i}" for i in range(2 * n + 2)]


def test_a_collection_needs_its_database():
    with pytest.raises(SystemExit):
        service._arguments(["--checkpoint", "c", "--bootstrap-servers", "broker:9092", "--collection", "posts"])
