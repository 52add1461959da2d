"""Stages of the corpus pipeline on documents with repeated and missing ids."""

import corpus_pipeline
from campuslake import configure


def test_one_row_of_each_group_stays(spark):
    # Made-up documents; each text is its own group.
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "green", "blue", "grey", "pink")]
    rows = [(1, 0), (1, 0), (2, 0), (3, 1), (3, 1), (None, 1), (None, 2), (None, 2), (4, 3), (None, 4)]
    docs = configure(spark).createDataFrame([(doc, texts[text], "en") for doc, text in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((texts.index(r["text"]), r["doc_id"]) for r in kept.collect()) == [(0, 1), (1, 3), (2, None), (3, 4), (4, None)]


def test_unlike_documents_with_one_id_stay(spark):
    # Made-up documents; the last two are near-duplicates of the first.
    texts = [" ".join(f"{word}{i}" for i in range(300)) for word in ("red", "green", "blue")]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[2]), (2, texts[0].upper()), (1, texts[0] + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()
    assert len(kept) == 3 and {r["doc_id"] for r in kept} == {1} and {r["text"].split()[0] for r in kept} == {"red0", "green0", "blue0"}


def test_a_leak_removes_only_its_own_document(spark, tmp_path):
    passage = " ".join(f"question{i}" for i in range(12))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, f"so: {passage}!"), (1, "clean"), (None, passage), (None, None)], "doc_id long, text string")
    kept = corpus_pipeline.remove_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "clean"), (None, None)]


def test_whole_run(spark, sf001):
    """Every stage keeps the columns of documents, drops what it should and leaves most clean documents."""
    from campuslake.llm import queries

    docs = queries.table(spark, sf001, "documents")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = docs.checkpoint()
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and len(set(sizes)) == 5 and sizes[-1] > sizes[0] / 2
    labels = queries.table(spark, sf001, "labels")
    left = docs.join(labels, "doc_id")
    # So few labelled documents hold only some of the insults.
    assert left.where("toxic = 1").count() < 0.4 * labels.where("toxic = 1").count()
    assert left.where("quality = 0").count() < 0.1 * labels.where("quality = 0").count()
    encoded = corpus_pipeline.encode(spark, docs, sf001)
    assert encoded.join(docs.select("doc_id", "text"), ["doc_id", "text"]).count() == sizes[-1]
