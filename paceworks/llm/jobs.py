"""The operators bound to a folder of tables: functions of ``(spark, source_dir)``.

``source_dir`` holds ``documents``, ``labels``, ``pages``, ``benchmark`` and
``embeddings`` as Parquet.  Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceworks.llm import (clusters, codebooks, decontamination, labelled, line_dedup, neighbours, pieces, quality, simhash,
                           token_counts, toxicity, url_rules)
from paceworks.llm.vectors import is_usable, whole_components
from paceworks.sources.tables import table_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SIMHASH_SHINGLE, SIMHASH_BITS = 3, 2
TOKEN_LIMIT = 1024
DROPOUT, DROPOUT_SEED = 0.1, 17
DIMENSIONS = 64
CODE_PARTS, CODE_ENTRIES, CODE_ROUNDS = 16, 64, 2
CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED = 40, 5, 2
#: One vector in so many is looked up, and so many neighbours are returned.
QUERY_STEP, NEIGHBOURS = 100, 10
#: How much the triangle inequality is relaxed. Measured recall is 0.99 or more on unit vectors of 64 dimensions.
RELAXATION = 4.0
HOST_RULES = (
    url_rules.HostRule("net", "/", url_rules.BLOCK),
    url_rules.HostRule("example.net", "/en/", url_rules.ALLOW),
    url_rules.HostRule("example.com", "/de/", url_rules.BLOCK),
    url_rules.HostRule("org", "/fr/", url_rules.ALLOW),
)


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer file, read on the driver and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _verdict(score: Column, threshold: float) -> Column:
    return (score >= threshold).cast("int").alias("predicted")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, by a factorisation machine trained on labelled ones."""
    documents = read(spark, source_dir, "documents")
    machine = quality.train_quality(documents, read(spark, source_dir, "labels"))
    scored = documents.select("doc_id", labelled.is_held_out(F.col("doc_id")).alias("held_out"),
                              quality.quality_score(machine, F.col("text"), F.col("n_chars")).alias("score"))
    return scored.select("*", _verdict(F.col("score"), QUALITY_THRESHOLD))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, by a learned lexicon that tolerates misspelling."""
    documents = read(spark, source_dir, "documents")
    model = toxicity.train_toxicity(documents, read(spark, source_dir, "labels"))
    scored = documents.select("doc_id", labelled.is_held_out(F.col("doc_id")).alias("held_out"),
                              toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.select("*", _verdict(F.col("score"), TOXICITY_THRESHOLD))


def encode_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``ids`` of each text under merge dropout, their number, and whether they decode to the text."""
    encode = pieces.encoder(tokenizer_file("piece_bpe_32k.model"), DROPOUT, DROPOUT_SEED)
    encoded = documents.select("doc_id", encode(F.col("text"), F.col("doc_id")).alias("encoded"))
    return encoded.select("doc_id", "encoded.ids", F.size("encoded.ids").alias("n_pieces"), "encoded.lossless")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with seeded merge dropout."""
    return encode_documents(read(spark, source_dir, "documents"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page's URL.

    The rules are mined from the quality labels of the documents that pages
    show: the last number in a URL's path is the id of its document.
    """
    pages = read(spark, source_dir, "pages").select("page_id", "url")
    shown = F.regexp_extract(url_rules.url_path(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    labels = read(spark, source_dir, "labels").where(F.col("quality").isNotNull())
    known = pages.select("url", F.when(shown != "", shown).cast("bigint").alias("doc_id"))
    examples = known.join(labels, "doc_id").select(
        "url", F.when(F.col("quality") == 1, url_rules.ALLOW).otherwise(url_rules.BLOCK).alias("verdict"))
    return url_rules.judge_urls(pages, examples, HOST_RULES).select("page_id", "host", "path", "rule", "verdict")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already holds."""
    return line_dedup.drop_repeated_lines(read(spark, source_dir, "documents"))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash of every document, and the near-duplicate group that it belongs to."""
    groups = simhash.near_duplicate_groups(read(spark, source_dir, "documents"), SIMHASH_SHINGLE, SIMHASH_BITS)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds the context length."""
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    counted = read(spark, source_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count(definition, F.col("text")).alias("n_tokens"))
    return counted.select("*", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    overlap = decontamination.benchmark_overlap(read(spark, source_dir, "benchmark"), F.col("text"))
    found = read(spark, source_dir, "documents").select("doc_id", overlap.alias("overlap"))
    return found.select(
        "doc_id", "overlap.n_words", decontamination.hit_words(F.col("overlap")).alias("n_hit"),
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("overlap")).alias("contaminated"))


def _whole_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable embeddings with whole-number ``components``."""
    embeddings = read(spark, source_dir, "embeddings").where(is_usable(F.col("embedding"), DIMENSIONS))
    return embeddings.select("vec_id", "label", whole_components(F.col("embedding")).alias("components"))


def _digest(numbers: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable embedding as a short code, with its coding error and that of all vectors with its label."""
    vectors = _whole_vectors(spark, source_dir)
    books = codebooks.train_codebooks(vectors, "vec_id", CODE_PARTS, CODE_ENTRIES, CODE_ROUNDS)
    coded = vectors.select("vec_id", "label", codebooks.vector_code(F.col("components"), books).alias("coded")).select(
        "vec_id", "label", "coded.*").checkpoint()
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(errors, coded["label"].eqNullSafe(errors["_label"])).select(
        "vec_id", "code", "error", "label_error",
        F.lit(_digest(books.astype(int).ravel().tolist())).alias("codebooks_sha256"))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every usable embedding, with squared distances and a digest of the centroid."""
    found = clusters.cluster_vectors(_whole_vectors(spark, source_dir), "vec_id", CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED)

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return found.members.select(
        "vec_id", "cluster", "distance", of_cluster(found.inertia, "bigint").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("bigint").alias("inertia"),
        of_cluster([_digest(centroid) for centroid in found.centroids], "string").alias("centroid_sha256"))


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest embeddings of every hundredth one."""
    embeddings = read(spark, source_dir, "embeddings").where(
        is_usable(F.col("embedding"), DIMENSIONS) & F.exists("embedding", lambda x: x != 0))
    vectors = embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest_neighbours(vectors, vectors.where(F.col("id") % QUERY_STEP == 0), NEIGHBOURS, RELAXATION)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
