"""Reports built on parsed messages, against reference SQL over the parsed rows.

Spark's parse is checked on its own (golden cases, whole-table Python checks);
here its output is handed to DuckDB as `parsed_messages`, so the joins,
reconciliations and picks downstream are checked independently.
"""

import os

import duckdb
import pytest

from postflow.compare import diff_frames
from postflow.plans import oracles, reports

TABLES = ["submissions", "messages", "send_log", "stored_posts", "subreddits", "ingest_offsets"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    parsed = reports.parse_messages(spark, folder).toPandas()
    con.register("parsed_fields_df", parsed)
    con.execute(
        "CREATE VIEW parsed_messages AS SELECT p.*, m.timestamp FROM parsed_fields_df p "
        "JOIN messages m USING (topic, partition, \"offset\")"
    )
    return con, folder


@pytest.mark.parametrize("name", oracles.parsed_oracle_names())
def test_parsed_report_matches_reference_sql(spark, duck, name):
    con, folder = duck
    got = getattr(reports, name)(spark, folder).toPandas()
    want = con.execute(oracles.parsed_oracle_sql(name)).df()
    if name == "recover_lost_documents":
        assert got.pop("processing_time").nunique() == 1
    if name == "repair_collection":
        # Recovered documents carry the clock of the run.
        got["processing_time"] = got["processing_time"].where(~got["recovered"])
    assert diff_frames(got, want[list(got.columns)]) == []
