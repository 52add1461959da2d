"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

The folder holds documents, labels, pages, benchmark, embeddings and conversations as
Parquet. Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm import (
    boosted_rules, chat, collocations, decontaminate, language, manifest, page_text, quality, simhash, subword_pieces, token_counts,
    top_products, toxicity,
)
from campuslake.llm.samples import in_fold, training_texts
from campuslake.session import configure

PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096
GOOD_FROM = 0.3
TOXIC_FROM = 0.7
# Training texts for each label value; the fits run on the driver.
QUALITY_SAMPLE = 600
TOXICITY_SAMPLE = 800
LANGUAGE_SAMPLE = 500
RULES_SAMPLE = 1_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = PIECE_MODEL) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.LineChain:
    """Fitted without the fifth of the labels that is held out."""
    sample = training_texts(documents, labels.where(~in_fold("doc_id", 5, 0)), "quality", QUALITY_SAMPLE)
    return quality.fit_line_chain(sample["text"].tolist(), sample["label"].to_numpy())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out."""
    documents = table(spark, data_dir, "documents")
    scored = quality.score_quality(documents, quality_model(documents, table(spark, data_dir, "labels")))
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    documents = table(spark, data_dir, "documents")
    sample = training_texts(documents, documents.where(~in_fold("doc_id", 5, 0)), "lang", LANGUAGE_SAMPLE)
    found = language.identify_language(documents, language.fit_language_tree(sample["text"].tolist(), sample["label"].to_numpy()))
    return found.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    found = page_text.extract_main_text(table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count of every document, and whether it exceeds the context."""
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and digest what they say when read back."""
    return chat.conversation_digests(chat.chat_windows(conversations))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary pieces of every document, and the text decoded from them."""
    model = tokenizer_path()
    return subword_pieces.decode_pieces(subword_pieces.encode_pieces(table(spark, data_dir, "documents"), model), model)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark passage, with the passage and its edits."""
    return decontaminate.find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    return top_products.top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.SubwordClassifier:
    """Fitted without the third of the labels that is held out."""
    sample = training_texts(documents, labels.where(~in_fold("doc_id", 3, 1)), "toxic", TOXICITY_SAMPLE)
    return toxicity.fit_subword_classifier(sample["text"].tolist(), sample["label"].to_numpy())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out."""
    documents = table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(documents, toxicity_model(documents, table(spark, data_dir, "labels")))
    return scored.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def rules_model(documents: DataFrame, labels: DataFrame) -> boosted_rules.BoostedTrees:
    """Fitted without the fifth of the labels that is held out."""
    sample = training_texts(documents, labels.where(~in_fold("doc_id", 5, 0)), "quality", RULES_SAMPLE)
    return boosted_rules.fit_rules(sample["text"].tolist(), sample["label"].to_numpy())


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether it passes the fixed and the learned quality rules."""
    documents = table(spark, data_dir, "documents")
    judged = boosted_rules.apply_rules(documents, rules_model(documents, table(spark, data_dir, "labels")))
    short_or_repetitive = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", short_or_repetitive).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= GOOD_FROM))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases among those seen 100 times or more."""
    return collocations.mine_collocations(table(spark, data_dir, "documents"), min_count=100, keep=2_000)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle root and proof of every document, and what a third of them give once their text is lower-cased."""
    documents = table(spark, data_dir, "documents")
    text = F.when(in_fold("doc_id", 3, 0), F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    leaves = documents.select(
        "doc_id", "lang", *[manifest.record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), t).alias(name) for name, t in (("leaf", F.col("text")), ("seen", text))]
    )
    proven = manifest.build_manifest(leaves, "lang", [F.asc_nulls_first("doc_id")], "leaf").withColumn("folded_root", manifest.fold(F.col("seen"), F.col("path")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
