"""From raw documents to vocabulary pieces, one written stage after another.

Toxic and poor documents go first, then all but one of each near-duplicate group and
every document with a benchmark passage; what remains is encoded. Each stage reads the
Parquet table that the one before it wrote, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm import queries
from campuslake.llm.decontaminate import without_benchmark_passages
from campuslake.llm.simhash import near_duplicates
from campuslake.llm.subword_pieces import decode_pieces, encode_pieces
from campuslake.llm.text_batches import keep_where
from campuslake.operators.dedup import first_per_key
from campuslake.session import configure, work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold."""
    model = queries.toxicity_model(docs, queries.table(spark, sf_dir, "labels"))
    return keep_where(docs, lambda texts: model.score(texts) < queries.TOXIC_FROM)


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored at or above the quality threshold."""
    model = queries.quality_model(docs, queries.table(spark, sf_dir, "labels"))
    return keep_where(docs, lambda texts: model.score(texts) >= queries.GOOD_FROM)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest doc_id, a null one only if there is no other.

    Rows are told apart by doc_id and text, so unlike documents that share a doc_id stay.
    Documents whose doc_id loses no row stay in place; only the others are looked up by their text too.
    """
    folder = work_dir(spark, "groups")
    rows = near_duplicates(docs).groupBy("group", "doc_id", "content").agg(F.count(F.lit(1)).alias("copies"))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    first = rows.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "content")).alias("first"))
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("content") == F.col("first.content"))
    # A struct of a null equals another, so rows without a doc_id pass the joins.
    marked = rows.join(first, "group").select(F.struct("doc_id").alias("_id"), F.struct("doc_id", "content").alias("_row"), "copies", stays.alias("stays"))
    marked.groupBy("_id").agg(F.sum("copies").alias("rows"), F.count_if("stays").alias("kept")).where("kept < rows").write.parquet(f"{folder}/changed")
    changed = spark.read.parquet(f"{folder}/changed")
    marked.where("stays").join(changed.where("kept > 0"), "_id", "left_semi").select("_row").write.parquet(f"{folder}/kept")
    named = docs.withColumn("_id", F.struct("doc_id"))
    some = named.join(changed.where("kept > 0"), "_id", "left_semi").withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("content")))
    once = first_per_key(some.join(spark.read.parquet(f"{folder}/kept"), "_row", "left_semi").drop("_id"), ["_row"], docs.columns)
    return named.join(changed, "_id", "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return without_benchmark_passages(docs, queries.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, piece_ids and the text decoded from them."""
    model = queries.tokenizer_path()
    return decode_pieces(encode_pieces(docs, model), model)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality classifier", remove_poor),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("vocabulary pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before it wrote."""
    folder = work_dir(configure(spark), "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
