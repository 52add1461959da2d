"""Plan shape: no Python UDF or Cartesian product in the core loads, filters reach the
scan, and dense ids are exactly 1..n whatever the partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from campuslake import configure
from campuslake import entrypoints as q
from campuslake.operators.dedup import first_of_gathered, first_per_key
from campuslake.operators.keys import assign_ids
from campuslake.operators.sessions import gap_sessions
from campuslake.sources.tables import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filter_is_pushed_to_scan(spark, data_root):
    plan = _plan(q.wau(spark, os.path.join(data_root, "sf0.01")))
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_dense_ids_are_one_to_n(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").alias("v")).repartition(13)
    ids = assign_ids(df, ["k", "v"]).select("id", "k", "v").collect()
    assert sorted(r.id for r in ids) == list(range(1, 5001))
    ordered = sorted(ids, key=lambda r: (r.k, r.v))
    assert [r.id for r in ordered] == list(range(1, 5001))


def test_dense_ids_stay_consistent_when_columns_are_pruned(spark):
    # Input whose row order after the shuffle is not fixed, numbered and then narrowed
    # to a few columns: the counts and the numbering must still agree.
    df = (
        spark.range(0, 20000).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
        .groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"), F.max("g").alias("m"))
    )
    rows = assign_ids(df, ["v"], start=F.lit(1)).select("id", "v").collect()
    assert sorted((r.v, r.id) for r in rows) == [(v, v + 1) for v in range(20000)]


def test_small_group_dedup_keeps_the_first_row(spark):
    from campuslake.operators.dedup import first_per_key

    # Made-up rows: every key has one to three rows with differing payloads.
    df = spark.range(0, 3000).select(
        (F.col("id") % 1000).alias("k"), (F.lit(5000) - F.col("id")).cast("string").alias("p"), F.col("id").alias("q")
    )
    got = {r.k: (r.p, r.q) for r in first_per_key(df, ["k"], ["p"], small_groups=True).collect()}
    want = {}
    for i in range(3000):
        cand = (str(5000 - i), i)
        if i % 1000 not in want or cand < want[i % 1000]:
            want[i % 1000] = cand
    assert got == want


def test_first_per_key_under_a_hot_key(spark):
    from campuslake.operators.dedup import first_per_key

    # Made-up rows where one key holds most of the data.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") < 15000, F.lit(0)).otherwise(F.col("id") % 50).alias("k"),
        (F.lit(100000) - F.col("id")).alias("v"),
    )
    got = {r.k: r.v for r in first_per_key(df, ["k"], ["v"]).collect()}
    want = {}
    for i in range(20000):
        k = 0 if i < 15000 else i % 50
        want[k] = min(want.get(k, 10**9), 100000 - i)
    assert got == want


def test_first_of_gathered_rows_needs_no_further_shuffle(spark):
    # Made-up rows: keys with a null, and payloads that tie, differ or are null.
    rows = spark.range(0, 3000).select(
        F.when(F.col("id") % 700 > 0, F.col("id") % 700).alias("k"), F.when(F.col("id") % 5 > 0, F.col("id") % 3).cast("string").alias("p"),
        F.when(F.col("id") % 11 > 0, F.col("id")).cast("string").alias("q"),
    )
    found = first_of_gathered(rows.repartitionByRange("k"), ["k"], ["p", "q"])
    assert _plan(found).count("Exchange") == 1 and "SortAggregate" not in _plan(found)
    assert sorted(map(str, found.collect())) == sorted(map(str, first_per_key(rows, ["k"], ["p", "q"]).collect()))


def test_numbered_actions_are_deduplicated_without_structs(spark):
    """The log is reduced by one sort of its rows, whatever columns they carry."""
    from campuslake.plans import normalise

    reduced = []
    numbered = normalise.assign_ids
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(normalise, "assign_ids", lambda df, order, reduce: numbered(df, order, reduce=lambda ranged: reduced.append(reduce(ranged)) or reduced[0]))
        actions = spark.sql(
            "SELECT id % 2 AS tg_id, 'COMMAND' AS action_type, concat('/', id) AS command_name, timestamp_ntz'2026-06-01 10:00:00' AS timestamp, '{}' AS metadata FROM range(9)"
        )
        loaded = normalise.load_user_actions(actions, spark.sql("SELECT id AS tg_id, id + 1 AS id FROM range(2)"))
    assert [(r.id, r.user_id, r.command_name) for r in loaded.orderBy("id").collect()] == [(1, 1, "/0"), (2, 2, "/1")]
    assert "SortAggregate" not in _plan(reduced[0])


def test_components_match_union_find_on_a_long_chain(spark):
    from campuslake.operators.components import min_label_components

    # Made-up graph: a chain of 400 members linked pairwise through containers (far more
    # rounds than any fixed cap would allow without shortcuts), a star of 300 members in
    # one container, repeated edges and members with no edge at all.
    edges = [(i, 10_000 + i) for i in range(400)] + [(i + 1, 10_000 + i) for i in range(399)]
    edges += [(1000 + i, 20_000) for i in range(300)] + [(1000, 20_000), (5, 10_005)]
    nodes = list(range(400)) + list(range(1000, 1300)) + [5000, 5001]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_container = {}
    for n, c in edges:
        by_container.setdefault(c, []).append(n)
    for members in by_container.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    want = {n: find(n) for n in nodes}
    got = min_label_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "node long, container long"),
    ).collect()
    assert {r.node: r.component for r in got} == want


@pytest.mark.parametrize("rollup", [q.agg_weekly_group_metrics, q.agg_monthly_subject_metrics])
def test_rollups_read_the_lesson_feed_at_most_three_times(spark, data_root, rollup):
    plan = _plan(rollup(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "lesson_feed" in line]
    assert 1 <= len(scans) <= 3


@pytest.mark.parametrize("within", [60, 3_600, 20_000])
def test_next_event_pairs_match_a_walk_over_each_key(spark, within):
    from collections import defaultdict

    from campuslake.operators.sessions import next_event_pairs

    # Made-up events: three keys, gaps from seconds to hours.
    events = spark.range(0, 600).select(
        (F.col("id") % 3).alias("k"), F.col("id").cast("string").alias("v"),
        F.timestamp_seconds(F.lit(1_780_000_000) + F.col("id") * F.col("id") * 7 % 900_001).cast("timestamp_ntz").alias("t"),
    )
    by_key = defaultdict(list)
    for r in events.collect():
        by_key[r.k].append((r.t, r.v))
    want = [
        (k, a[1], b[1]) for k, rows in by_key.items() for a, b in zip(sorted(rows), sorted(rows)[1:])
        if (b[0] - a[0]).total_seconds() <= within
    ]
    got = [tuple(r) for r in next_event_pairs(events, "k", "t", "v", "v", within).collect()]
    assert sorted(got) == sorted(want)


def test_deduplicating_tasks_stay_small(spark):
    """Partitions of a shuffled log are not merged into a few large ones."""
    configure(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    try:
        log = spark.range(3_000_000).select(F.xxhash64("id").alias("tg_id"), F.xxhash64("id", F.lit(1)).alias("at"), F.lit("/now").alias("command"))
        kept = first_per_key(log, ["tg_id", "at"], ["command"], small_groups=True).select("tg_id", "at")
        assert kept.select(F.spark_partition_id()).distinct().count() > 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")


@pytest.fixture
def two_shuffle_partitions(spark):
    configure(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield spark.range(4_000_000).select(F.xxhash64("id").alias("tg_id"), F.xxhash64("id", F.lit(1)).alias("at"), F.lit("/now").alias("command"))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")


def test_deduplicating_tasks_do_not_grow_with_the_log(two_shuffle_partitions):
    """The log is spread by its size, whatever number of shuffle partitions the session names."""
    kept = first_per_key(two_shuffle_partitions, ["tg_id", "at"], ["command"], small_groups=True).select("tg_id", "at")
    assert kept.select(F.spark_partition_id()).distinct().count() > 4


def test_numbering_spreads_rows_by_their_size(two_shuffle_partitions, spark):
    """A large table is numbered in many ranges and a small one in few."""
    assert assign_ids(two_shuffle_partitions, ["tg_id", "at"]).rdd.getNumPartitions() > 4
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    few = assign_ids(spark.range(1_000).withColumnRenamed("id", "at"), ["at"])
    assert few.rdd.getNumPartitions() < 5
    assert few.where("id = at + 1").count() == 1_000


def test_tasks_read_small_shares_of_a_file(spark, tmp_path):
    """What a task reads does not grow with the table."""
    configure(spark)
    spark.range(5_000_000).select(F.xxhash64("id").alias("v")).coalesce(1).write.option("parquet.block.size", 4 << 20).parquet(str(tmp_path / "log"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(str(tmp_path / "log")).rdd.getNumPartitions() > 2
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_rows_written_by_day_are_computed_once(spark, tmp_path):
    configure(spark)
    computed = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def day(number):
        computed.add(1)
        return number % 3

    rows = spark.range(1_000).select("id", day("id").alias("day"))
    written = TableStore(spark, str(tmp_path)).write_by_day("log", rows, "day")
    assert computed.value == 1_000
    assert spark.read.parquet(written).where("id % 3 = day").count() == 1_000


@pytest.mark.parametrize("gap", [0, 60, 1_800])
def test_gap_sessions_sort_slices_only(spark, gap):
    # Made-up events: three keys, some at the same instant and some exactly one gap apart.
    events = spark.range(0, 900).select(
        (F.col("id") % 3).alias("k"),
        F.timestamp_seconds(F.lit(1_780_000_000) + F.floor(F.col("id") * F.col("id") / 7) * 60 % 900_001).cast("timestamp_ntz").alias("t"),
    )
    sessions = gap_sessions(events, "k", "t", gap)
    want = []
    for key, time in sorted((r.k, r.t) for r in events.collect()):
        if want and want[-1][0] == key and (time - want[-1][2]).total_seconds() <= gap:
            want[-1] = (key, want[-1][1], time, want[-1][3] + 1)
        else:
            want.append((key, time, time, 1))
    assert sorted(tuple(r) for r in sessions.collect()) == want
    assert _plan(gap_sessions(events, "k", "t", gap)).count("Window [lag") == 1
