"""JSON metadata fields, latency percentiles, lookahead and the approximate metrics,
each against a direct Python computation over the same rows."""

import json
import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from campuslake import entrypoints as q
from campuslake.plans.normalise import NORMALISED_TABLES_SQL
from tests.oracle import duck


def _strict(text):
    try:
        return json.loads(text, parse_constant=lambda t: (_ for _ in ()).throw(ValueError(t)))
    except (ValueError, TypeError):
        return None


@pytest.fixture(scope="module")
def actions(data_root):
    con = duck(os.path.join(data_root, "sf0.01"))
    return con.execute("WITH " + NORMALISED_TABLES_SQL + ' SELECT id, user_id, action_type, command_name, "timestamp", metadata FROM user_actions').fetchall()


def _latencies(actions):
    out = defaultdict(list)
    for _id, _u, kind, cmd, ts, meta in actions:
        if kind != "API_CALL" or meta is None:
            continue
        doc = _strict(meta)
        if isinstance(doc, dict) and type(doc.get("latency_ms")) is int:
            out[cmd].append((ts, doc["latency_ms"]))
    return out


def _nearest_rank(values, p):
    s = sorted(values)
    return s[max(1, math.ceil(p * len(s))) - 1]


def test_command_response_latency(spark, data_root, actions):
    got = {r.command_name: r for r in q.command_response_latency(spark, os.path.join(data_root, "sf0.01")).collect()}
    want = _latencies(actions)
    assert set(got) == set(want)
    for cmd, pairs in want.items():
        vals = [v for _, v in pairs]
        r = got[cmd]
        assert r.calls == len(vals) and r.max_ms == max(vals)
        assert r.p50_ms == _nearest_rank(vals, 0.5) and r.p95_ms == _nearest_rank(vals, 0.95)
        assert abs(r.mean_ms - sum(vals) / len(vals)) < 1e-6


def test_requested_date_lookahead(spark, data_root, actions):
    import datetime as dt

    want = defaultdict(set)
    calls = Counter()
    for _id, user, kind, cmd, ts, meta in actions:
        if kind != "API_CALL" or meta is None or ts is None:
            continue
        doc = _strict(meta)
        if not isinstance(doc, dict):
            continue
        text = doc["date"] if isinstance(doc.get("date"), str) else doc.get("from") if isinstance(doc.get("from"), str) else None
        try:
            asked = dt.date.fromisoformat(text) if text and len(text) == 10 else None
        except ValueError:
            asked = None
        if asked is None:
            continue
        key = (cmd, (asked - ts.date()).days)
        calls[key] += 1
        want[key].add(user)
    got = {(r.command_name, r.lookahead_days): (r.calls, r.users) for r in q.requested_date_lookahead(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert got == {k: (calls[k], len(want[k])) for k in calls}


def test_approx_daily_active_users_within_bounds(spark, data_root, actions):
    exact = defaultdict(set)
    for _id, user, _k, _c, ts, _m in actions:
        if ts is not None:
            exact[ts.date()].add(user)
    got = {r.date: r.dau_approx for r in q.approx_daily_active_users(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert set(got) == set(exact)
    for day, users in exact.items():
        n = len(users)
        if n < 100:
            assert abs(got[day] - n) <= 1
        else:
            assert abs(got[day] - n) <= 0.06 * n


def test_approx_heavy_users_finds_every_heavy_account(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "action_feed.parquet")
    counts = dict(duckdb.sql(f"SELECT tg_id, count(*) FROM '{path}' WHERE tg_id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.tg_id: r.count_approx for r in q.approx_heavy_users(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert {t for t, c in counts.items() if c > 0.01 * total} <= set(got)
    assert all(counts[t] >= 0.005 * total and abs(c - counts[t]) <= 0.005 * total for t, c in got.items())


def test_approx_latency_quantiles_rank_error(spark, data_root, actions):
    groups = defaultdict(list)
    for cmd, pairs in _latencies(actions).items():
        for ts, v in pairs:
            if ts is not None:
                groups[(ts.date(), cmd)].append(v)
    rows = q.approx_latency_quantiles(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = sorted(groups[(r.date, r.command_name)])
        n = len(vals)
        assert r.calls == n
        for p, got in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            target = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
