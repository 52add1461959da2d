"""The Merkle manifest against hashing the whole table in plain Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from campuslake.llm import manifest, queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])))


def grown(nodes):
    """Root of a list of digests and, for each, the digests before and after its ancestors."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, place in enumerate(at):
            first = place - place % 8
            run = nodes[first : first + 8]
            paths[own].append(("".join(run[: place % 8]), "".join(run[place % 8 + 1 :])))
            at[own] = place // 8
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def wanted(rows):
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for lang in langs]
    trees = [grown([leaf_of(r) for r in group]) for group in groups]
    root, tops = grown([tree[0] for tree in trees])
    result = []
    for group, (subroot, paths), top in zip(groups, trees, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            text = row[1]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and text:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf_of((row[0], text, *row[2:]))
            for before, after in path + top:
                folded = digest(before + folded + after)
            proof = digest("".join(before + after for before, after in path + top))
            result.append((row[0], leaf_of(row), subroot, root, proof, folded, folded == root))
    return result


def rows_for(sizes):
    rows = []
    for lang, size in sizes.items():
        rows += [(len(rows) + i, f"Text {i} é|:-", lang, None if i % 5 == 0 else "src", i if i % 7 else None) for i in range(size)]
    return rows


@pytest.mark.parametrize("rows", [
    rows_for({"en": 700, None: 65, "de": 8, "é": 9, "z": 1}),
    rows_for({"a" * (i + 1): i % 3 + 1 for i in range(70)}),
    [(5, "Alone", "en", "s", 5)],
    [(5, "Twice", "en", "s", 5)] * 2 + [(None, "A", "en", "s", 1), (None, None, "en", None, None), (5, "", "en", "s", 5)],
], ids=["uneven groups", "many groups", "one row", "repeated and null ids"])
def test_manifest_matches_plain_hashing(spark, tmp_path, rows):
    frame = spark.createDataFrame(rows, DOCUMENTS).withColumns({c: F.lit("clash") for c in ("place", "tree", "digest", "leaf", "root")})
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.document_manifest(spark, str(tmp_path)).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found), key=key) == sorted(wanted(rows), key=key)
    assert all(r["verified"] for r in found if not r["doc_id"] or zlib.crc32(str(r["doc_id"]).encode()) % 3)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.document_manifest(spark, str(tmp_path)).count() == 0


def test_fields_that_join_to_the_same_text_differ(spark):
    row = spark.range(1).select(
        manifest.record_digest(F.lit("ab"), F.lit("c")).alias("a"), manifest.record_digest(F.lit("a"), F.lit("bc")).alias("b"),
        manifest.record_digest(F.lit("-")).alias("c"), manifest.record_digest(F.lit(None)).alias("d"),
    ).first()
    assert len(set(row)) == 4
