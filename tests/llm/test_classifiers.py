"""Quality, toxicity and language models: held-out accuracy and odd texts."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from campuslake.llm import language, quality, queries, toxicity
from campuslake.llm.text_batches import keep_where, text_slices

WORDS = "the river runs past old houses and people walk along it every evening with their dogs".split()
SCHEMA = "doc_id long, text string"


def prose(rng, words=WORDS, lines=6):
    return "\n".join(" ".join(rng.choices(words, k=12)) + "." for _ in range(lines))


def debris(rng):
    return "\n".join(" | ".join(rng.choices(WORDS, k=9)) + " ###" for _ in range(6))


def test_quality_separates_prose_from_debris():
    rng = random.Random(1)
    texts = [prose(rng) if i % 2 else debris(rng) for i in range(200)]
    model = quality.fit_line_chain(texts[:100], np.arange(100) % 2)
    scores = model.score(texts[100:])
    assert ((scores >= 0.5) == (np.arange(100) % 2 == 1)).mean() > 0.97


def test_one_bad_line_weighs_by_its_length():
    rng = random.Random(2)
    model = quality.fit_line_chain([prose(rng) if i % 2 else debris(rng) for i in range(100)], np.arange(100) % 2)
    whole, spoilt, bad = model.score([prose(rng, lines=20), prose(rng, lines=20) + "\n| ###", debris(rng)])
    assert min(whole, spoilt) > 0.9 and bad < 0.1


def test_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    model = quality.LineChain(np.zeros(1), rng.normal(size=(2, 2)))
    evidence = np.exp(rng.normal(size=5)).tolist()
    total, good = 0.0, np.zeros(5)
    for path in range(32):
        labels = [path >> i & 1 for i in range(5)]
        weight = np.prod([e if y else 1 for e, y in zip(evidence, labels, strict=True)])
        weight *= np.exp(sum(model.links[a, b] for a, b in zip(labels, labels[1:], strict=False)))
        total += weight
        good += weight * np.array(labels)
    assert np.allclose(model.marginals(evidence), good / total)


def test_toxicity_finds_unseen_spellings_in_long_texts():
    # Made-up insults: one stem with endings, some of which training never sees.
    rng = random.Random(4)
    endings = ["ak", "akel", "akos", "aking", "akt", "akle", "aken", "akis"]

    def text(toxic, known):
        words = rng.choices(WORDS, k=200)
        if toxic:
            words[rng.randrange(200)] = "zorb" + rng.choice(endings[:5] if known else endings[5:])
        return " ".join(words)

    labels = np.arange(300) % 2
    model = toxicity.fit_subword_classifier([text(y, True) for y in labels], labels)
    scores = model.score([text(y, False) for y in labels])
    assert ((scores >= 0.7) == labels).mean() > 0.95


def test_language_within_and_across_families():
    words = {
        "en": "the and of this with from they have which".split(), "de": "der und von diese mit aus sie haben welche".split(),
        "fr": "le et de cette avec depuis ils ont quelle".split(), "es": "el y de esta con desde ellos tienen cual".split(),
    }
    rng = random.Random(5)
    names = np.array(sorted(words) * 40, dtype=object)
    tree = language.fit_language_tree([prose(rng, words[n], 2) for n in names], names)
    found, scores = tree.predict([prose(rng, words[n], 2) for n in names] + ["", "123 !?"])
    assert (np.array(found[:-2]) == names).mean() > 0.97
    assert found[-2:] == ["und", "und"] and ((scores >= 0) & (scores <= 1)).all()


@pytest.mark.parametrize("label", [[], [1, 1]])
def test_nothing_to_learn_still_scores(label):
    texts = ["a b"] * len(label)
    for model in (quality.fit_line_chain(texts, np.array(label)), toxicity.fit_subword_classifier(texts, np.array(label))):
        scores = model.score(["", "any text"])
        assert ((scores > 0.9) if label else (scores == 0.5)).all()
    assert language.fit_language_tree([], np.array([])).predict(["text"])[0] == ["und"]


def test_rows_keep_their_columns_and_nulls(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "a" * 200_000, None), (3, "", "z")], f"{SCHEMA}, score string")
    model = quality.fit_line_chain([], np.array([]))
    assert quality.score_quality(docs, model).count() == 4
    assert quality.score_quality(docs.limit(0), model).count() == 0
    kept = keep_where(docs, lambda texts: np.array([len(t) < 9 for t in texts]))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, None, "x"), (1, None, "x"), (3, "", "z")]


def test_held_out_scores_on_the_corpus(spark, sf001):
    labels = queries.table(spark, sf001, "labels").toPandas().set_index("doc_id")
    found = queries.document_quality(spark, sf001).toPandas().set_index("doc_id").join(labels, how="inner")
    held = found[found["held_out"]]
    assert (held["predicted"] == held["quality"]).mean() > 0.93
    documents = queries.table(spark, sf001, "documents").select("doc_id", "lang").toPandas().set_index("doc_id")
    languages = queries.document_language(spark, sf001).toPandas().set_index("doc_id").join(documents)
    held = languages[languages["held_out"]]
    assert (held["lang_pred"] == held["lang"]).mean() > 0.97


@pytest.mark.parametrize("model", ["quality", "language"])
def test_many_short_texts_or_lines_need_little_memory(model):
    """Peak memory of numpy and Python while scoring stays far below what one row per text and feature would take."""
    if model == "quality":
        score, texts = quality.fit_line_chain([prose(random.Random(1)), debris(random.Random(1))], np.array([1, 0])).score, ["12\n" * 1_000_000]
    else:
        tree = language.fit_language_tree(["the and of", "der die das"], np.array(["en", "de"], dtype=object))
        batch = pa.RecordBatch.from_arrays([pa.array(["abcde"] * 10_000)], names=["text"])
        texts = list(text_slices([batch], "text", 2 << 20, language.PROFILE_ROWS))
        score = lambda slices: [tree.predict(part.column("text").to_pylist()) for part in slices]
    tracemalloc.start()
    score(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250 << 20


def test_slices_of_text_stay_small():
    """Scoring takes many times the memory of its slice."""
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 500_000] * 8})
    assert [part.num_rows for part in text_slices([batch], "text")] == [2] * 4
