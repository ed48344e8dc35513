"""Document fingerprints that reveal which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup sketch.  Every paragraph digest
is added to one cell of each of three tables; a cell holds a count, the
digests and their check values, each combined by exclusive or.  Subtracting
two sketches cancels all shared paragraphs.  Cells left with one digest give
it away; taking it out of its other cells frees more.  If cells remain, both
sketches are built anew at a larger size.

Cells are rows, and each step is a sum over the cells of a pair of texts.
The digests of a pair are dealt to one task once; no later step shuffles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells per table, tried in turn.  A sketch recovers about 2.4 times as many differences.
SIZES = (128, 1024, 8192, 65536)
TABLES = 3
#: Each round takes lone digests out of every table in turn.
ROUNDS = 3
#: Digests that a task sums at a time; their cells take up to about 200 MB.
TASK_DIGESTS = 250_000
MOST_TASKS = 100_000
#: So many names of pairs, 12 bytes each, are sent to every task; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000
#: A paragraph ends with a line, and with a sentence or word that has certain last letters. These are rare enough to make
#: paragraphs of some length, and frequent enough to cut long stretches without lines.
PARAGRAPH_END = r"(?<=\n)|(?<=[a-hA-H0-4][.!?])|(?<=[。！？])|(?<=[a-d0-4][hpx08ьйх])(?=\s)"
#: Words end at white space; in scripts without spaces, every character is a word.
WORD_END = r"\s+|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"
#: The first words of a text, within so many characters, are paragraphs too, so that texts of a few words have several parts.
FIRST_WORDS, FIRST_CHARACTERS = 8, 200


#: Numbers that stand for no cell: a recovered digest, and the digest of a whole sketch.
RECOVERED, LEFT_SKETCH, RIGHT_SKETCH = -1, -2, -3
PAIR = ("row", "place")


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs; a NULL or blank text has none.

    Where a text is cut depends on the few characters before the cut and not
    on the text's length, so unchanged parts of an edited text keep their
    digests.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(F.substring(whole, 1, FIRST_CHARACTERS), WORD_END), lambda word: word != "")
    parts = F.filter(F.transform(F.split(whole, PARAGRAPH_END), lambda part: F.btrim(part, F.lit(" \t\r\n\f\x0b"))),
                     lambda part: part != "")
    # A text that the first words tell whole needs no other parts.
    is_told = (F.length(whole) <= FIRST_CHARACTERS) & (F.size(words) <= FIRST_WORDS)
    return F.array_distinct(F.concat(
        F.transform(F.slice(words, 1, FIRST_WORDS), lambda word: F.xxhash64(word)),
        F.transform(F.when(is_told, F.array().cast("array<string>")).otherwise(parts), lambda part: F.xxhash64(part))))


def _cell(digest: Column, table: int, size: int) -> Column:
    return (F.pmod(F.xxhash64(digest, F.lit(table)), F.lit(size)) + table * size).cast("int")


def _mark(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(TABLES))


def _entry(cell: Column | int, count: Column | int, digest: Column | int, mark: Column | int, recovered: Column | int = 0) -> Column:
    def column(value: Column | int, kind: str, name: str) -> Column:
        return (F.lit(value) if isinstance(value, int) else value).cast(kind).alias(name)

    return F.struct(column(cell, "int", "cell"), column(recovered, "bigint", "recovered"), column(count, "bigint", "count"),
                    column(digest, "bigint", "digest"), column(mark, "bigint", "mark"))


def _summed(entries: DataFrame, *keys: str) -> DataFrame:
    """One row per cell that is not empty."""
    cells = entries.groupBy(*PAIR, *keys, "cell", "recovered").agg(
        F.sum("count").alias("count"), F.bit_xor("digest").alias("digest"), F.bit_xor("mark").alias("mark"))
    return cells.where((F.col("count") != 0) | (F.col("digest") != 0) | (F.col("mark") != 0))


def sketches(pairs: DataFrame, size: int = SIZES[0]) -> DataFrame:
    """The cells of both sketches of each pair; ``side`` is 1 for left and -1 for right.

    ``pairs`` has ``row`` and ``place``, which name a pair, and the digests
    ``left`` and ``right``.  Equal digests give equal sketches.
    """
    sides = F.array(*[F.struct(F.lit(sign).alias("side"), F.col(side).alias("digests"))
                      for side, sign in (("left", 1), ("right", -1))])
    digest = F.col("digest")
    added = pairs.select(*PAIR, F.inline(sides)).select(*PAIR, "side", F.explode("digests").alias("digest")).select(
        *PAIR, "side", F.inline(F.array(*[_entry(_cell(digest, n, size), 1, digest, _mark(digest)) for n in range(TABLES)])))
    return _summed(added, "side")


def subtracted(cells: DataFrame) -> DataFrame:
    """Left sketches minus right ones, along with a digest of either sketch."""
    whole = F.when(F.col("side") == 1, LEFT_SKETCH).otherwise(RIGHT_SKETCH)
    content = [F.col(name) for name in ("cell", "count", "digest", "mark")]
    return _summed(cells.select(*PAIR, F.inline(F.array(
        _entry(F.col("cell"), F.col("side") * F.col("count"), F.col("digest"), F.col("mark")),
        _entry(whole, 0, F.xxhash64(*content), F.xxhash64(F.lit(TABLES), *content))))))


def peeled(cells: DataFrame, size: int = SIZES[0]) -> DataFrame:
    """Take lone digests out of subtracted sketches until none is left, or the rounds are over.

    Recovered digests stand in rows of their own, with a count of 1 for left
    and -1 for right.  A digest has one cell in each table, so going table by
    table recovers none twice.
    """
    cell, count, digest, mark = (F.col(name) for name in ("cell", "count", "digest", "mark"))

    def step(table: int) -> Column:
        is_alone = (F.abs(count) == 1) & (cell == _cell(digest, table, size)) & (mark == _mark(digest))
        others = [_entry(_cell(digest, n, size), -count, digest, mark) for n in range(TABLES) if n != table]
        return F.inline(F.when(is_alone, F.array(_entry(RECOVERED, count, 0, 0, digest), *others))
                        .otherwise(F.array(_entry(cell, count, digest, mark, F.col("recovered")))))

    for taken in [step(table) for table in range(TABLES)] * ROUNDS:
        cells = _summed(cells.select(*PAIR, taken))
    return cells


def _differences(pairs: DataFrame, size: int) -> DataFrame:
    """Per pair: the digests of both sketches, and the number of differing paragraphs, NULL if peeling gets stuck."""
    cells = peeled(subtracted(sketches(pairs, size)), size)
    is_stuck = F.max((F.col("cell") >= 0).cast("int")) == 1
    sketch_digests = [F.max(F.when(F.col("cell") == whole, F.col(part))).alias(f"{side}_{part}")
                      for side, whole in (("left", LEFT_SKETCH), ("right", RIGHT_SKETCH)) for part in ("digest", "mark")]
    return cells.groupBy(*PAIR).agg(*sketch_digests, F.when(~is_stuck, F.count_if(F.col("cell") == RECOVERED)).alias("differing"))


def _dealt(rows: DataFrame, *digests: str) -> DataFrame:
    """Rows dealt to as many tasks as their digests need."""
    total = rows.agg(F.sum(sum((F.size(name) for name in digests), F.lit(0)))).first()[0] or 0
    return rows.repartition(min(MOST_TASKS, math.ceil(total / TASK_DIGESTS) or 1), "row")


def compare_versions(texts: DataFrame, base: str, others: list[str], sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """Fingerprint the text column ``base`` and compare it with each of ``others``.

    The text columns are replaced by ``<column>_fingerprint``, and by
    ``near_<other>``: shared paragraphs over all paragraphs of two texts, 0 to
    1.  All other columns and all rows stay, repeated ones too.  NULL counts as
    an empty text, and two texts without paragraphs are alike.  Pairs whose
    largest sketches cannot be peeled have their digests compared directly.
    """
    versions = [base, *others]
    kept = [name for name in texts.columns if name not in versions]
    told = texts.select(F.struct(*kept).alias("kept"), F.monotonically_increasing_id().alias("row"),
                        *[paragraph_digests(F.col(name)).alias(f"digests_{n}") for n, name in enumerate(versions)]).checkpoint()
    arrays = [f"digests_{n}" for n in range(len(versions))]

    def pairs(rows: DataFrame) -> DataFrame:
        return rows.select("row", F.inline(F.array(*[
            F.struct(F.lit(n).alias("place"), F.col(arrays[0]).alias("left"), F.col(arrays[n]).alias("right"))
            for n in range(1, len(versions))])))

    def unpeeled(found: DataFrame) -> DataFrame | None:
        """The pairs that peeling got stuck on, with their digests."""
        stuck = found.where(F.col("differing").isNull()).select(*PAIR)
        count = stuck.count()
        return pairs(told).join(F.broadcast(stuck) if count <= BROADCAST_PAIRS else stuck, list(PAIR), "left_semi") if count else None

    answers = found = _differences(pairs(_dealt(told.select("row", *arrays), *arrays)), sizes[0]).checkpoint()
    left = unpeeled(found)
    for size in sizes[1:]:
        if left is None:
            break
        found = _differences(_dealt(left, "left", "right"), size).select(*PAIR, "differing").checkpoint()
        answers, left = answers.unionByName(found, allowMissingColumns=True), unpeeled(found)
    if left is not None:
        answers = answers.unionByName(left.select(*PAIR, (
            F.size(F.array_except("left", "right")) + F.size(F.array_except("right", "left"))).cast("bigint").alias("differing")),
            allowMissingColumns=True)

    def of_place(n: int, name: str) -> Column:
        return F.max(F.when(F.col("place") == n, F.col(name)))

    sides = [(0, 1, "left"), *[(n, n, "right") for n in range(1, len(versions))]]
    by_row = answers.groupBy("row").agg(
        *[of_place(place, f"{side}_{part}").alias(f"{part}_{n}") for n, place, side in sides for part in ("digest", "mark")],
        *[of_place(n, "differing").alias(f"differing_{n}") for n in range(1, len(versions))])

    def fingerprint(n: int) -> Column:
        return F.lower(F.concat(*[F.lpad(F.hex(F.coalesce(f"{part}_{n}", F.lit(0))), 16, "0") for part in ("digest", "mark")]))

    def near(n: int) -> Column:
        total, differing = F.col("size_0") + F.col(f"size_{n}"), F.coalesce(f"differing_{n}", F.lit(0))
        return F.when(total == 0, 1.0).otherwise((total - differing) / (total + differing))

    sized = told.select("kept", "row", *[F.size(name).alias(f"size_{n}") for n, name in enumerate(arrays)])
    return sized.join(by_row, "row", "left").select(
        "kept.*", *[fingerprint(n).alias(f"{name}_fingerprint") for n, name in enumerate(versions)],
        *[near(n).alias(f"near_{name}") for n, name in enumerate(versions) if n])
