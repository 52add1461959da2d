"""Collocations against a brute-force count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from campuslake.llm import collocations

SCHEMA = "doc_id long, text string, lang string"


def wanted(rows, min_count, keep):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        inner = {
            p[i:j] for p, b in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and b >= found[p[i:j]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:keep], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_rows():
    rng = random.Random(11)
    words = ["the", "of", "New", "YORK", "é", "É", "x y", "a-b", "city", "hall", "日本"]
    rows = []
    for i in range(300):
        parts = []
        for _ in range(rng.randrange(30)):
            parts.append(rng.choice(["new york city hall of", "once upon a time there", *words]))
            parts.append(rng.choice([" ", " ", "  ", "\t", " ", ", ", ".", "\n", "\r\n", "\v"]))
        rows.append((i, "".join(parts), rng.choice(["en", "en", "de", None, "und"])))
    return [*rows, (900, None, "en"), (901, "", "fr"), (902, "...", "fr"), (903, "only once", "fr"), *[(904, "Same same same", "en")] * 9]


def test_phrases_match_a_full_count(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("clash") for c in ("phrase", "n", "place")}).repartition(3)
    for keep in (7, 1_000):
        found = collocations.mine_collocations(frame, min_count=9, keep=keep).collect()
        assert sorted(map(tuple, found)) == wanted(rows, 9, keep)
    assert len(found) > 60
    assert collocations.mine_collocations(frame.limit(0)).count() == 0


def test_full_tables_change_nothing(spark):
    """With every bit set nothing ends an edge early, and all frequent counts stay the same."""
    frame = spark.createDataFrame(made_up_rows(), SCHEMA)
    full = [np.full(1 << (bits - 3), 255, dtype=np.uint8) for bits in (collocations.PAIR_BITS, collocations.TRIPLE_BITS)]

    def flows(pairs, triples):
        total, rows = Counter(), collocations.count_edges(frame, pairs, triples).collect()
        for r in rows:
            words = (r["phrase"] or "").split(" ")
            total.update({(r["lang"], *words[:k]): r["n"] for k in range(1, len(words) + 1)})
        return {p: n for p, n in total.items() if n >= 9}, len(rows)

    pairs = collocations.frequent_pairs(frame, 9)
    (every, most), (frequent, fewer) = flows(*full), flows(pairs, collocations.frequent_triples(frame, pairs, 9))
    assert every == frequent and fewer < most


def test_a_task_hands_over_each_phrase_once(spark):
    """Counts are added up over all slices that a task reads."""
    frame = spark.createDataFrame(made_up_rows(), SCHEMA).coalesce(1)
    pairs = collocations.frequent_pairs(frame, 9)
    triples = collocations.frequent_triples(frame, pairs, 9)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        rows = collocations.count_edges(frame, pairs, triples).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) == len({(r["lang"], r["phrase"]) for r in rows}) > 60


def test_handed_over_phrases_do_not_grow_with_the_files(spark):
    """A common phrase comes once per task, and tasks are not more than twice the cores."""
    tasks = 2 * spark.sparkContext.defaultParallelism
    frame = spark.createDataFrame([(i, "over and over", "en") for i in range(8 * tasks)], SCHEMA).repartition(4 * tasks)
    pairs = collocations.frequent_pairs(frame, 9)
    triples = collocations.frequent_triples(frame, pairs, 9)
    rows = collocations.count_edges(collocations.in_few_tasks(frame), pairs, triples).where("phrase = 'over and over'").collect()
    assert sum(r["n"] for r in rows) == 8 * tasks and len(rows) <= tasks


def test_full_tasks_hand_over_rare_phrases_only(spark):
    """Counts stay exact when a task hands over early, and the largest count waits for the end."""
    frame = spark.sql("SELECT concat('the w', id % 60) AS text, 'en' AS lang FROM range(0, 35000, 1, 1)")
    pairs = collocations.frequent_pairs(frame, 9)
    triples = collocations.frequent_triples(frame, pairs, 9)

    def counted(most_held):
        found = defaultdict(list)
        for r in collocations.count_edges(frame, pairs, triples, most_held).collect():
            found[r["phrase"]].append(r["n"])
        return found

    whole, early = counted(1_000), counted(40)
    assert {p: sum(n) for p, n in early.items()} == {p: sum(n) for p, n in whole.items()}
    assert max(map(len, whole.values())) == 1 < max(map(len, early.values()))
    assert early[None] == [70_000]


def test_scores_beyond_64_bits(spark):
    huge = spark.sql("SELECT CAST(9000000000000000 AS DECIMAL(19,0)) AS a, CAST(3 AS DECIMAL(19,0)) AS b")
    product = F.col("a") * F.col("a") * F.lit(1000).cast("decimal(4,0)")
    got = huge.select(F.call_function("div", product, F.col("a") * F.col("b"))).first()[0]
    assert got == 1000 * 9000000000000000**2 // (9000000000000000 * 3)
