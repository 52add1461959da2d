"""Near-duplicates, benchmark passages and vector search against brute force."""

import itertools
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from campuslake.llm import decontaminate, simhash
from campuslake.llm.components import smallest_reachable
from campuslake.llm.top_products import top_products

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in "nrstlm"]


def smallest_by_union(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in list(root)}


@pytest.mark.parametrize("shape", ["random", "chain", "star"])
def test_components_match_union_find(spark, shape):
    rng = random.Random(6)
    pairs = {
        "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(200)],
        "chain": [(i, i + 1) for i in range(40)], "star": [(500, i) for i in range(200)],
    }[shape]
    pairs = [(a, b) for a, b in pairs if a != b]
    found = smallest_reachable(spark.createDataFrame(pairs, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == smallest_by_union(pairs)


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(60):
        words = rng.choices(WORDS, k=900)
        texts += [" ".join(words), " ".join(words).upper()]
        for _ in range(3):
            words = [*words]
            words[rng.randrange(900)] = rng.choice(WORDS)
            texts.append(" ".join(words))
    texts += [None, "", " \n", "one", "ONE", "one two"]
    docs = spark.createDataFrame([(i * 3 + 1, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, bits string")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    bits = {i: int(r["fingerprint"], 16) for i, r in found.items()}
    near = [(a, b) for a in bits for b in bits if a <= b and (bits[a] ^ bits[b]).bit_count() <= 4]
    assert len(found) == len(texts) and bits[max(bits)] == simhash.fingerprint("one two", 4)
    assert {i: r["component_id"] for i, r in found.items()} == smallest_by_union(near)
    assert len(set(smallest_by_union(near).values())) < 150
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_an_id_are_grouped(spark):
    rows = [(None, "red green blue grey"), (7, "red green blue grey"), (None, "one two three four"), (None, "one two three four"), (9, None), (8, "")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 0), (0, 7), (7, 7), (8, 8), (9, 8)]
    assert len({r["group"] for r in found}) == 3


def test_spanning_links_connect_a_large_group():
    bits = np.array([(1 << 40) | (1 << i) for i in range(40)] * 60, dtype=np.uint64)
    low, high = simhash.spanning_links(bits, bits, 4)
    assert len(low) == 2 * len(bits) - 1 and set(high.tolist()) == {0}


def edits_to_part(passage, text):
    cost = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        after = [i]
        for j, other in enumerate(text, 1):
            after.append(min(after[-1] + 1, cost[j] + 1, cost[j - 1] + (letter != other)))
        cost = after
    return min(cost)


def test_passages_match_full_alignment(spark):
    rng = random.Random(8)
    items = [" ".join(rng.choices(WORDS, k=25)) for _ in range(6)]
    rows = []
    for number in range(120):
        part = list(rng.choice(items))
        for _ in range(rng.randrange(14)):
            part[rng.randrange(len(part))] = rng.choice(["", "q", "xy"])
        rows.append((number, " ".join([*rng.choices(WORDS, k=30), "".join(part).title(), *rng.choices(WORDS, k=30)])))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (77, None), (78, "short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontaminate.find_benchmark_passages(docs, bench).collect()}
    wanted = {}
    for doc, text in rows:
        for item, passage in enumerate(items):
            edits = edits_to_part(passage, text.lower())
            if edits <= decontaminate.edit_budget(len(passage)):
                wanted[doc, item] = edits
    assert found == wanted and 20 < len(wanted) < 120
    assert decontaminate.find_benchmark_passages(docs, bench.limit(0)).count() == 0


def test_repeated_characters_stay_cheap_and_exact(spark):
    # Made-up items that share a line of dashes, and texts full of them.
    rng = random.Random(14)
    rule = "-" * 40
    items = [f"{' '.join(rng.choices(WORDS, k=6))} {rule} {' '.join(rng.choices(WORDS, k=6))}" for _ in range(100)]
    search = decontaminate.PassageSearch(list(range(100)), [decontaminate.plain(item) for item in items])
    start = time.process_time()
    assert search.matches(["-" * 1_000_000, "=-" * 200_000 + "x"]) == []
    found = search.matches(["-" * 300_000 + items[3][20:] + "-" * 300_000 + items[7] + "=-" * 100_000, f"a {rule}\n" * 500])
    assert time.process_time() - start < 40 and found == [(0, 7, 0)]
    for _ in range(200):
        text = "".join(rng.choice([rule, "-", "-" * rng.randrange(200), "=-" * rng.randrange(90), "ab", items[0][:60], items[0][60:]]) for _ in range(6))
        edits = edits_to_part(search.passages[0].decode(), text)
        wanted = [(0, 0, edits)] if edits <= decontaminate.edit_budget(len(items[0])) else []
        assert [match for match in search.matches([text]) if match[1] == 0] == wanted


def test_parts_of_a_shortened_text_are_those_of_the_whole():
    rng = random.Random(15)
    for _ in range(300):
        text = b"".join(rng.choice([b"a", b"ab", b"abc", b"abcd", b"x"]) * rng.randrange(60) for _ in range(5))
        short, reach = decontaminate.shortened(text, 12), 12
        assert {text[i : i + reach] for i in range(len(text) - reach + 1)} == {short[i : i + reach] for i in range(len(short) - reach + 1)}


def test_short_passages_are_found_as_whole_words(spark):
    # Made-up items of under 12 characters.
    items = ["什么是引力波", "Who am  I?", "cat", "猫", "été", "cat", " "]
    texts = ["请问什么是引力波呢", "so, who am i? a concatenation", "“Cat” (été)", "黑猫来了", "étés cats", None, "the cat"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r) for r in decontaminate.find_benchmark_passages(docs, bench).collect())
    assert found == [(0, 0, 0), (1, 1, 0), (2, 2, 0), (2, 4, 0), (2, 5, 0), (3, 3, 0), (6, 2, 0), (6, 5, 0)]


def test_top_products_match_all_products(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(400, 12)) * rng.exponential(size=(400, 1))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [1.0, None]), (1040, [float("nan")] * 12), (1060, [float("inf")] * 12)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = top_products(frame, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    whole = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int)
    wanted = []
    for query in range(0, 400, 20):
        scores = whole @ whole[query]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != query)[:5]
        wanted += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert list(map(tuple, found)) == wanted
    assert top_products(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert top_products(frame.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_repeated_and_nameless_rows_in_vector_search(spark):
    rng = np.random.default_rng(16)
    vectors = {i: rng.normal(size=4).tolist() for i in range(60)}
    rows = [*vectors.items(), (0, vectors[0]), (0, vectors[0]), (5, vectors[5]), (None, [9.0] * 4), (20, [1.0, 2.0, 3.0, 4.0])]
    found = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5).collect()
    whole = [(i, np.floor(64 * np.array(v, dtype=np.float32).astype(float))) for i, v in [*vectors.items(), rows[-1]]]
    wanted = []
    for query, own in [row for row in whole if row[0] % 20 == 0]:
        best = sorted((-int(v @ own), i) for i, v in whole if i != query)[:5]
        wanted += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_blocks_out_of_reach_are_left_out(spark, monkeypatch):
    from campuslake.llm import top_products as search

    monkeypatch.setattr(search, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(17)
    vectors = rng.normal(size=(600, 6)) * np.geomspace(1, 1e-3, 600)[:, None] * 100
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = sorted(map(tuple, top_products(frame, F.col("vec_id") % 100 == 0, k=4).collect()))
    whole = np.floor(64 * vectors).astype(int)
    wanted = []
    for query in range(0, 600, 100):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[query]) if i != query)[:4]
        wanted += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert found == wanted


def test_vectors_are_never_broadcast(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(200)]
    found = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=3)
    lines = found._jdf.queryExecution().executedPlan().toString().splitlines()
    for at, line in enumerate(lines):
        if "BroadcastExchange" in line:
            depth = re.search(r"\w", line).start()
            below = itertools.takewhile(lambda other: re.search(r"\w", other).start() > depth, filter(str.strip, lines[at + 1 :]))
            assert not any("data#" in other for other in below)
    assert found.count() == 30
