"""Type-2 history: the batch application equals applying changes one at a time."""

import datetime as dt

from pyspark.sql import functions as F

from campuslake.operators.scd2 import HISTORY_COLUMNS, history_violations
from campuslake.plans.history import actions_by_historical_group, apply_group_changes, last_applied_seq

D = dt.date


def _dims(spark):
    users = spark.createDataFrame(
        [(1, 1, 101, 1, False, D(2026, 5, 1)), (2, 2, 102, None, True, D(2026, 5, 3)), (3, 3, 103, 2, False, D(2026, 5, 5))],
        "user_key long, user_id long, tg_id long, group_key long, is_admin boolean, valid_from date",
    ).withColumn("valid_to", F.lit(None).cast("date")).withColumn("is_current", F.lit(True))
    groups = spark.createDataFrame([(1, "24-A"), (2, "25-B"), (3, "26-C")], "group_key long, group_name string")
    return users.select(*HISTORY_COLUMNS), groups


CHANGES = [
    (1, 101, "25-B", D(2026, 6, 1)),
    (2, 101, "25-B", D(2026, 6, 2)),   # repeat of the same move: no-op
    (3, 101, "24-A", D(2026, 6, 10)),
    (4, 102, None, D(2026, 6, 1)),     # already without a group: no-op
    (5, 102, "nope", D(2026, 6, 2)),   # unknown group acts as none: no-op
    (6, 103, "26-C", D(2026, 5, 1)),   # back-dated: closes the old row before it starts
    (7, 999, "24-A", D(2026, 6, 1)),   # unknown account: ignored
    (8, 102, "26-C", D(2026, 6, 3)),
]


def _sequential(dim_rows, groups, changes):
    rows = [dict(r) for r in dim_rows]
    key_of = {g: k for k, g in groups}
    next_key = max(r["user_key"] for r in rows) + 1
    for _seq, tg, name, day in sorted(changes):
        cur = [r for r in rows if r["tg_id"] == tg and r["is_current"]]
        if not cur:
            continue
        cur = cur[0]
        new = key_of.get(name)
        if cur["group_key"] == new:
            continue
        cur["valid_to"] = day - dt.timedelta(days=1)
        cur["is_current"] = False
        rows.append(dict(cur, user_key=next_key, group_key=new, valid_from=day, valid_to=None, is_current=True))
        next_key += 1
    return sorted(tuple(r[c] for c in HISTORY_COLUMNS) for r in rows)


def test_batch_equals_sequential(spark):
    users, groups = _dims(spark)
    changes = spark.createDataFrame(CHANGES, "seq long, tg_id long, new_group_name string, change_date date")
    got = sorted(tuple(r) for r in apply_group_changes(users, groups, changes).collect())
    want = _sequential([r.asDict() for r in users.collect()], [(r.group_key, r.group_name) for r in groups.collect()], CHANGES)
    assert got == want


def test_one_current_row_and_rerun_is_noop(spark):
    users, groups = _dims(spark)
    changes = spark.createDataFrame(CHANGES, "seq long, tg_id long, new_group_name string, change_date date")
    once = apply_group_changes(users, groups, changes)
    currents = once.where("is_current").groupBy("user_id").count().where("count != 1").count()
    assert currents == 0
    again = apply_group_changes(once, groups, changes, applied_through=last_applied_seq(changes))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_history_violations_flags_back_dated_change(spark):
    users, groups = _dims(spark)
    changes = spark.createDataFrame(CHANGES, "seq long, tg_id long, new_group_name string, change_date date")
    found = {(r.user_id, r.rule) for r in history_violations(apply_group_changes(users, groups, changes)).collect()}
    assert (3, "inverted") in found
    assert all(uid == 3 for uid, _ in found)


def test_actions_credit_the_group_held_on_the_day(spark, odd_dir):
    from collections import defaultdict

    from campuslake import entrypoints as q

    hist = q.apply_group_changes(spark, odd_dir).collect()
    versions = defaultdict(list)
    for r in hist:
        versions[r.tg_id].append((r.valid_from, r.user_key, r.group_key))
    users = {r.id: r.tg_id for r in q.load_users(spark, odd_dir).collect()}
    actions, members = defaultdict(int), defaultdict(set)
    for r in q.load_user_actions(spark, odd_dir).where("timestamp IS NOT NULL").collect():
        tg, day = users[r.user_id], r.timestamp.date()
        held = [v for v in versions[tg] if v[0] is not None and v[0] <= day]
        group = max(held)[2] if held else min(versions[tg], key=lambda v: (v[0] is None, v))[2]
        actions[(day, group)] += 1
        members[(day, group)].add(tg)
    got = {(r.activity_date, r.group_key): (r.actions, r.active_users) for r in q.actions_by_historical_group(spark, odd_dir).collect()}
    assert got == {k: (n, len(members[k])) for k, n in actions.items()}


def test_crediting_actions_does_not_multiply_them_by_versions(spark):
    # Made-up accounts: one has 40 versions, one per day, the other joins after its first action.
    history = [(1, k, k % 3, D(2026, 6, 1) + dt.timedelta(k)) for k in range(40)] + [(2, 90, None, D(2026, 6, 5)), (2, 91, 7, D(2026, 6, 5)), (2, 92, 8, None)]
    actions = spark.sql(
        "SELECT user_id, timestamp_ntz'2026-06-04 10:00:00' + make_dt_interval(day) AS timestamp"
        " FROM VALUES (1L), (1L), (2L), (3L) AS u(user_id), (SELECT explode(sequence(0, 2)) AS day)"
    )
    found = actions_by_historical_group(actions, spark.createDataFrame(history, "user_id long, user_key long, group_key long, valid_from date"))
    assert sorted((r.activity_date.day, r.group_key, r.actions, r.active_users) for r in found.collect()) == [
        (4, 0, 2, 1), (4, 8, 1, 1), (5, 1, 2, 1), (5, 7, 1, 1), (6, 2, 2, 1), (6, 7, 1, 1),
    ]
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_gap_is_a_day_no_version_covers(spark):
    day = "date'2026-06-{:02}'".format
    versions = {
        1: [(1, 5), (8, None)], 2: [(1, 5), (6, None)], 3: [(1, 10), (3, 4), (8, None)], 4: [(10, 8), (12, None)], 5: [(1, 5), (10, 8), (10, None)],
    }
    rows = " UNION ALL ".join(
        f"SELECT {user}L AS user_id, {n}L AS user_key, {day(a)} AS valid_from, {day(b) if b else 'CAST(NULL AS DATE)'} AS valid_to, {b is None} AS is_current"
        for user, spans in versions.items() for n, (a, b) in enumerate(spans)
    )
    assert {r.user_id for r in history_violations(spark.sql(rows)).where("rule = 'gap'").collect()} == {1, 4, 5}
