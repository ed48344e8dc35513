"""Near-duplicate groups by SimHash, found by meeting in the middle.

Two fingerprints within ``max_bits`` bits of each other have a value halfway
between them.  So every distinct fingerprint emits all values within half
the radius, the values are shuffled, and fingerprints that meet are linked.
A value is met by as many fingerprints as its ball holds at most, whatever
the number of documents, because copies share one fingerprint.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceworks.llm.components import connected_components
from paceworks.session import shared_dir

BITS = 64
HASH_SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    Words end at ASCII white space and A-Z count as a-z.  A text of fewer
    words than a shingle is one shingle; one without words, or NULL, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[at:] for at in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), map(b" ".join, runs)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[low:low + (1 << 16)].astype("<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash_column(text: Column, shingle: int) -> Column:
    """A column with the SimHash of each text."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(value.as_py(), shingle) for value in texts], pa.int64())

    return fingerprints(text)


def _masks(bits: int) -> list[int]:
    """All signed 64-bit values with at most ``bits`` bits set."""
    chosen = (sum(1 << at for at in places) for n in range(bits + 1) for places in combinations(range(BITS), n))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in chosen]


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    Around each value, all fingerprints within the rounded-up half are near
    enough to each one within the rounded-down half.  Linking them to the
    smallest of the latter keeps the groups whole with a link per
    fingerprint, not one per pair.  With ``max_bits`` 0 there are no links.
    """
    outer, inner = (max_bits + 1) // 2, max_bits // 2
    balls = fingerprints.select("fingerprint", F.explode(F.array(*map(F.lit, _masks(outer)))).alias("mask"))
    met = balls.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"))
    near = F.when(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("value"))) <= inner, F.col("fingerprint"))
    return (met.withColumn("center", F.min(near).over(Window.partitionBy("value")))
            .where((F.col("fingerprint") != F.col("center"))
                   & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("center"))) <= max_bits))
            .select(F.col("fingerprint").alias("a"), F.col("center").alias("b")).distinct())


def near_duplicate_groups(documents: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``documents``.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    bits reach, directly or through other documents.  Texts without words
    share fingerprint 0 and link like any others.
    """
    shared_dir(documents.sparkSession)
    prints = documents.select("doc_id", simhash_column(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(firsts, max_bits))
    linked = groups.join(firsts, groups["node"] == firsts["fingerprint"])
    roots = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    moved = groups.join(roots, "component").select(F.col("node").alias("fingerprint"), "component_id")
    settled = firsts.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(settled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the one with the smallest id.

    Rows without an id cannot be told apart and all stay.
    """
    kept = (near_duplicate_groups(documents, shingle, max_bits)
            .where(F.col("doc_id") == F.col("component_id")).select("doc_id"))
    return (documents.where(F.col("doc_id").isNotNull()).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .select(documents.columns)
            .unionByName(documents.where(F.col("doc_id").isNull())))
