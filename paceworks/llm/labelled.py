"""Labelled documents for training, and the fold held out from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A classifier learns from at most so many labelled documents.
TRAINING_ROWS = 6000


def is_held_out(doc_id: Column) -> Column:
    """One in five documents, by a checksum of the id, is never trained on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_documents(documents: DataFrame, labels: DataFrame, label: str,
                       max_rows: int = TRAINING_ROWS) -> DataFrame:
    """``label`` and text columns of at most ``max_rows`` labelled documents.

    The sample is the same in every run: the labelled ids with the smallest
    hashes, held-out ids and NULL labels left out.  It is bounded, so it is
    broadcast to the documents.
    """
    sample = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
              .limit(max_rows))
    texts = documents.select("doc_id", "text", "n_chars")
    return (texts.join(F.broadcast(sample), texts["doc_id"] == sample["labelled_id"])
            .select("label", "text", "n_chars"))
