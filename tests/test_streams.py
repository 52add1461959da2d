"""Streamed sessions and latency alerts, with rows that arrive late."""

import datetime as dt

import pytest

from campuslake import configure
from campuslake.sources.feeds import ACTION_FEED
from campuslake.sources.tables import TableStore
from campuslake.streaming import actions as streams


def at(hour, minute, day=16):
    return dt.datetime(2026, 6, day, hour, minute)


@pytest.fixture
def deliver(spark, tmp_path):
    """Add made-up actions of account 1 to the streamed folder as one file."""
    configure(spark)

    def add(*rows):
        full = [(1, kind, None, time, metadata) for kind, time, metadata in rows]
        spark.createDataFrame(full, ACTION_FEED).coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        return str(tmp_path / "inbox")

    return add


def test_a_late_action_joins_two_sessions(spark, deliver, tmp_path):
    store, users = TableStore(spark, str(tmp_path / "store")), spark.createDataFrame([(7, 1)], "id long, tg_id long")

    def sessions(until=None):
        return sorted(tuple(r) for r in streams.close_sessions(store, until).collect())

    def run(inbox):
        streams.user_sessions(spark, inbox, users, store, str(tmp_path / "progress"))

    run(deliver(("COMMAND", at(23, 50, 15), None), ("COMMAND", at(0, 10), None), ("COMMAND", at(0, 10), None), ("ERROR", at(1, 0), None), ("COMMAND", at(9, 0, 18), None)))
    assert sessions() == [(7, at(23, 50, 15), at(0, 10), 2, 2, 1200), (7, at(1, 0), at(1, 0), 1, 0, 0), (7, at(9, 0, 18), at(9, 0, 18), 1, 1, 0)]
    assert len(sessions(until=at(9, 0, 18))) == 2
    before = store.release_folders("sessions")
    run(deliver(("COMMAND", at(0, 35), None), ("ERROR", at(1, 0), None)))
    assert sessions() == [(7, at(23, 50, 15), at(1, 0), 4, 3, 4200), (7, at(9, 0, 18), at(9, 0, 18), 1, 1, 0)]
    after = store.release_folders("sessions")
    assert {name for name in after if after[name] != before[name]} == {"session_events/2026-06-16", "session_pieces/2026-06-16"}


def test_alerts_cover_the_last_window_and_are_withdrawn(spark, deliver, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))

    def alerts(inbox):
        streams.latency_by_window(spark, inbox, store, str(tmp_path / "progress"))
        return sorted((r["window_start"], r["calls"], r["median_ms"]) for r in streams.latency_alerts(store).collect())

    slow, fast = '{"latency_ms": 900}', '{"latency_ms": 20}'
    assert alerts(deliver(("API_CALL", at(10, 1), slow), ("API_CALL", at(10, 6), slow))) == [(at(10, 0), 1, 900), (at(10, 5), 1, 900)]
    assert alerts(deliver(("API_CALL", at(10, 2), fast), ("API_CALL", at(10, 3), fast))) == [(at(10, 5), 1, 900)]


def test_calls_days_late_count_in_their_window(spark, deliver, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))

    def alerts(inbox):
        streams.latency_by_window(spark, inbox, store, str(tmp_path / "progress"))
        return sorted((r["window_start"], r["calls"], r["median_ms"]) for r in streams.latency_alerts(store).collect())

    slow, fast = '{"latency_ms": 900}', '{"latency_ms": 20}'
    first = deliver(("API_CALL", at(10, 1), slow), ("API_CALL", at(10, 6), fast), ("API_CALL", at(9, 0, 18), slow))
    assert alerts(first) == [(at(10, 0), 1, 900), (at(9, 0, 18), 1, 900)]
    before = store.release_folders("latency")
    late = deliver(("API_CALL", at(10, 2), fast), ("API_CALL", at(10, 7), slow), ("API_CALL", at(10, 7), slow))
    assert alerts(late) == [(at(10, 5), 3, 900), (at(9, 0, 18), 1, 900)]
    after = store.release_folders("latency")
    assert {name for name in after if after[name] != before[name]} == {"latency_calls/2026-06-16", "latency_windows/2026-06-16"}


def test_hourly_counts_take_in_late_and_repeated_rows(spark, deliver, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))

    def counts(inbox):
        streams.hourly_command_counts(spark, inbox, store, str(tmp_path / "progress"))
        latest = streams.latest_by_key(store.read_parts("hourly_versions"), ["window_start", "command_name"], ["count"])
        return sorted((r["window_start"], r["count"]) for r in latest.collect())

    assert counts(deliver(("COMMAND", at(9, 59), None), ("COMMAND", at(10, 0), None), ("ERROR", at(10, 1), None))) == [(at(9, 0), 1), (at(10, 0), 1)]
    # A day later, a command two days late and one delivered twice.
    late = deliver(("COMMAND", at(9, 5, 17), None), ("COMMAND", at(10, 30), None), ("COMMAND", at(10, 30), None), ("COMMAND", at(8, 0, 15), None))
    assert counts(late) == [(at(8, 0, 15), 1), (at(9, 0), 1), (at(10, 0), 3), (at(9, 0, 17), 1)]


def test_watermark_drops_repeats_and_rows_too_late(spark, deliver, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))

    def kept(inbox):
        streams.dedup_with_watermark(spark, inbox, store, str(tmp_path / "progress"))
        return sorted(r["timestamp"] for r in store.read_parts("deduplicated_actions").collect())

    first = [at(9, 0), at(10, 0)]
    assert kept(deliver(*(("COMMAND", time, None) for time in [*first, at(10, 0)]))) == first
    # Far ahead of the watermark: from now on rows of the first day are too late.
    assert kept(deliver(("COMMAND", at(10, 0), None), ("COMMAND", at(12, 0, 20), None))) == [*first, at(12, 0, 20)]
    assert kept(deliver(("COMMAND", at(11, 0), None), ("COMMAND", at(12, 0, 20), None), ("COMMAND", at(12, 1, 20), None))) == [
        *first, at(12, 0, 20), at(12, 1, 20)
    ]
