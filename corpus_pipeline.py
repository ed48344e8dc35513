"""From raw documents to encoded training text, in five stages.

Each stage takes what its predecessor kept, is written as Parquet to the
shared folder and read again, so a lost executor repeats one stage at most.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceworks.llm import decontamination, jobs, line_dedup, quality, simhash
from paceworks.session import job_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    machine = quality.train_quality(docs, jobs.read(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(machine, F.col("text"), F.col("n_chars")) >= jobs.QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one resembles."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, jobs.SIMHASH_SHINGLE, jobs.SIMHASH_BITS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark passages to a notable part."""
    overlap = decontamination.benchmark_overlap(jobs.read(spark, sf_dir, "benchmark"), F.col("text"))
    return docs.where(~decontamination.is_contaminated(overlap))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document."""
    return jobs.encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded table."""
    docs = jobs.read(spark, sf_dir, "documents")
    folder = job_dir(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
