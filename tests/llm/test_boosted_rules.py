"""Document statistics against direct counts, and the trees' constraints and accuracy."""

import random
import re
from collections import Counter

import numpy as np

from campuslake.llm import boosted_rules, queries

TEXTS = [
    "", " \n\t", "one", "a b c a b c", "a b c\na b c\n\n a b c\na b c", "x x x x", "# $5 | <b> *", "é è ü\r\n日本 語", "A\n\nA\n\nB\nA",
    "tick tock " * 50, "word " * 30_000,
]


def direct_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)]


def test_counts_match_direct_ones(spark):
    rng = random.Random(12)
    texts = TEXTS + ["".join(rng.choices(["a", "b", " ", "\n", "# ", "é "], k=rng.randrange(60))) for _ in range(300)]
    assert boosted_rules.statistics(texts)[0].tolist() == [direct_counts(text) for text in texts]
    assert boosted_rules.statistics([])[0].shape == (0, 5)
    rows = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "a b", "y")], "doc_id long, text string, score string")
    found = boosted_rules.apply_rules(rows, boosted_rules.fit_rules([], np.array([])))
    assert sorted((r["doc_id"] or 0, r["n_words"], r["score"]) for r in found.collect()) == [(0, 2, 0.5), (1, 0, 0.5), (1, 0, 0.5)]
    assert boosted_rules.apply_rules(rows.limit(0), boosted_rules.fit_rules(["a"], np.array([1]))).count() == 0


def test_scores_never_move_against_a_sign():
    rng = np.random.default_rng(13)
    rates = rng.random((900, 3))
    # Made up so that the labels themselves break the rule for half of the range.
    good = ((np.sin(6 * rates[:, 0]) + rates[:, 1] - rates[:, 2]) > 0.3).astype(float)
    model = boosted_rules.fit_trees(rates, good, [-1, 1, 0])
    for feature, sign in ((0, -1), (1, 1)):
        rows = np.repeat(rng.random((50, 3)), 40, axis=0)
        rows[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        assert (sign * np.diff(model.score(rows).reshape(50, 40)) >= -1e-12).all()
    free = boosted_rules.fit_trees(rates, good, [0, 0, 0])
    assert ((free.score(rates) > 0.5) == good).mean() > 0.95


def test_one_label_decides_every_score():
    assert (boosted_rules.fit_rules(["a", "b"], np.array([1, 1])).score(np.zeros((2, 9))) > 0.99).all()


def test_held_out_verdicts(spark, sf001):
    labels = queries.table(spark, sf001, "labels").where(queries.in_fold("doc_id", 5, 0)).toPandas().set_index("doc_id")
    found = queries.document_rules(spark, sf001).toPandas().set_index("doc_id").join(labels, how="inner")
    judged = found[~found["base_failed"]]
    assert (judged["kept"] == (judged["quality"] == 1)).mean() > 0.95
    assert not found[found["base_failed"]]["kept"].any()
