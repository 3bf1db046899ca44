"""Recovering and refreshing: a second run finds nothing left to do."""

from postflow.operators import recovery
from postflow.session import read_table


def test_recovered_documents_are_not_found_again(spark, data_root):
    folder = f"{data_root}/sf0.01"
    messages, offsets, stored = (read_table(spark, folder, t) for t in ("messages", "ingest_offsets", "stored_posts"))
    lost = recovery.lost_documents(messages, offsets, stored)
    assert not lost.isEmpty()
    grown = stored.select("id").unionByName(lost.select("id"))
    assert recovery.lost_documents(messages, offsets, grown).isEmpty()


def test_payloads_sent_again_are_not_failed_any_more(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sent, landed = (read_table(spark, folder, t) for t in ("send_log", "messages"))
    failed = recovery.failed_sends(sent, landed)
    assert not failed.isEmpty()
    grown = landed.select("topic", "value").unionByName(failed.select("topic", "value"))
    assert recovery.failed_sends(sent, grown).isEmpty()


def test_refreshing_twice_changes_nothing(spark, data_root):
    folder = f"{data_root}/sf0.01"
    stored, feed = (read_table(spark, folder, t) for t in ("stored_posts", "submissions"))
    once = recovery.refreshed_scores(stored, feed)
    twice = recovery.refreshed_scores(once.drop("refreshed_at"), feed)
    assert once.exceptAll(twice).isEmpty() and once.count() == stored.count()
