"""Training samples of bounded size and the fixed held-out split."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_STEPS = 1 << 20


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the key, written as text, falls in the given fold."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def training_texts(
    documents: DataFrame, labels: DataFrame, label: str, per_value: int, max_chars: int = 20_000, max_values: int = 200
) -> pd.DataFrame:
    """Collect texts with their label: about `per_value` for each label value.

    Rows are chosen by a hash of doc_id, so the sample is the same in every run. What
    reaches the driver is bounded by per_value * max_values texts of max_chars; the
    commonest max_values label values are learned. Null labels and texts are left out.
    Returns the columns text and label, ordered by doc_id.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    sizes = known.groupBy("label").count().orderBy(F.desc("count"), "label").limit(max_values).collect()
    if not sizes:
        return pd.DataFrame({"text": [], "label": []})
    shares = F.create_map(*[F.lit(x) for row in sizes for x in (row["label"], min(1.0, per_value / row["count"]))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(HASH_STEPS)) / HASH_STEPS
    chosen = known.where(draw < F.try_element_at(shares, F.col("label")))
    rows = (
        documents.select("doc_id", "text")
        .where(F.length("text") <= max_chars)
        .join(F.broadcast(chosen), "doc_id")
        .toPandas()
    )
    return rows.sort_values(["doc_id", "text"])[["text", "label"]].reset_index(drop=True)
