"""Removal of repeated lines, by an exact set-similarity join.

A line is the set of its words.  It goes when an earlier line shares at
least ``SIMILARITY`` of the words that either has (Jaccard).  Two such sets
must meet in their rarest words, so lines are first joined on a short prefix
of words in order of rarity.  The join passes pairs whose lengths, places of
the shared word and parity bits allow the similarity.  Lines with such a
partner are joined again with their whole word sets, and compared exactly.

Order is by ``doc_id`` and place in the document.  Words are compared by
their 64-bit hashes.  Half of a hash serves to find lines that may share a
word, never to tell that they do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paceworks.llm.textbatch import mixed, text_slices, word_hashes
from paceworks.session import shared_dir

SIMILARITY = 0.8
#: Words share so many counters of their frequency. A clash only makes a word look less rare.
COUNTERS = 1 << 22

#: ``words`` names the line's word set, which has ``size`` words. ``place`` packs the word's rank in it and the line's number.
PREFIX_ROWS = "word bigint, words bigint, parity bigint, more bigint, size int, place bigint, doc_id bigint"
PREFIX_COLUMNS = ("word", "words", "parity", "more", "size", "place", "doc_id")
#: Lines of so many words have a second set of parity bits, because the first is too small to tell them apart.
LONG_LINE = 80


def _line_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and number of every line, then the hash and line of every word."""
    begins = np.unique(np.concatenate([starts[:-1], np.flatnonzero(data == 10) + 1]))
    begins = begins[begins < len(data)]
    owner = np.searchsorted(starts, begins, "right") - 1
    number = np.arange(len(begins)) - np.searchsorted(begins, starts[owner])
    hashes, line = word_hashes(data, np.append(begins, len(data)))
    return owner, number, hashes, line


def word_rarity(documents: DataFrame) -> np.ndarray:
    """How common each hashed word is in all documents, on a logarithmic scale from 0 to 255."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                hashes, _ = word_hashes(part.data, part.starts)
                slots, uses = np.unique((hashes & np.uint64(COUNTERS - 1)).astype(np.int32), return_counts=True)
                totals[slots] += uses
        slots = np.flatnonzero(totals)
        for low in range(0, len(slots), 100_000):
            some = slots[low:low + 100_000]
            yield pa.record_batch({"slot": pa.array(some.astype(np.int32)), "uses": pa.array(totals[some])})

    counted = (documents.select("text").mapInArrow(count, "slot int, uses bigint")
               .groupBy("slot").agg(F.least(F.round(8 * F.log2(F.sum("uses"))), F.lit(255)).cast("short").alias("rank"))
               .toArrow())
    rarity = np.zeros(COUNTERS, np.uint8)
    rarity[counted["slot"].to_numpy()] = counted["rank"].to_numpy()
    return rarity


def _ordered_sets(rarity: np.ndarray, hashes: np.ndarray, line: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each line, rarest first: (rarity, half hash) keys, whole hashes and lines."""
    keys = rarity[(hashes & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32)
    if len(line) and line[-1] >> 24:
        order = np.lexsort((keys, line))
    else:
        order = np.argsort(line.astype(np.uint64) << np.uint64(40) | keys)
    keys, words, line = keys[order], hashes[order], line[order]
    same = (keys[1:] == keys[:-1]) & (line[1:] == line[:-1])
    if np.any(same & (words[1:] != words[:-1])):
        order = np.lexsort((words, keys, line))
        words = words[order]
    new = np.ones(len(keys), bool)
    new[1:] = ~same | (words[1:] != words[:-1])
    return keys[new], words[new], line[new]


def _prefix_size(size: np.ndarray) -> np.ndarray:
    """How many of a line's rarest words must be looked at to meet every similar line."""
    return size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1


def _prefix_rows(rarity: np.ndarray) -> Callable:
    """Rows of each line's prefix words; repeats within a slice come as rows of size 0."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in text_slices(batch.column("text")):
                owner, number, hashes, line = _line_words(part.data, part.starts)
                if not len(hashes):
                    continue
                keys, words, line = _ordered_sets(rarity, hashes, line)
                starts = np.flatnonzero(np.diff(line, prepend=-1))
                used, size = line[starts], np.diff(np.append(starts, len(line)))
                spread = mixed(words)
                name = mixed(np.add.reduceat(spread, starts)).astype(np.int64)
                parity = np.bitwise_xor.reduceat(np.uint64(1) << (spread >> np.uint64(58)), starts).astype(np.int64)
                more = np.bitwise_xor.reduceat((spread & np.uint64(1)) << (spread >> np.uint64(58)), starts).astype(np.int64)
                more[size < LONG_LINE] = 0
                doc, place = ids[part.first + owner[used]], number[used]
                first = np.zeros(len(used), bool)
                order = np.lexsort((place, doc, size, parity, name))
                same = [np.diff(key[order], prepend=key[order[0]]) == 0 for key in (name, parity, size)]
                first[order] = ~np.logical_and.reduce(same)
                first[order[0]] = True
                at = np.repeat(np.arange(len(used)), size)
                depth = np.arange(len(words)) - starts[at]
                # Two words of a line with the same key give one row, or the line would meet itself.
                fresh = (depth == 0) | (np.diff(keys, prepend=keys[0]) != 0)
                chosen = np.flatnonzero(first[at] & fresh & (depth < _prefix_size(size)[at]))
                at, again = at[chosen], np.flatnonzero(~first)
                both = np.concatenate([at, again])
                nothing = np.zeros(len(again), np.int64)
                yield pa.record_batch({
                    "word": pa.array(np.concatenate([keys[chosen].astype(np.int64), parity[again]])),
                    "words": pa.array(name[both]), "parity": pa.array(parity[both]), "more": pa.array(more[both]),
                    "size": pa.array(np.concatenate([size[at], nothing]).astype(np.int32)),
                    "place": pa.array(np.concatenate([depth[chosen] << 32, nothing]) | place[both]),
                    "doc_id": pa.array(doc[both])})

    return rows


def _word_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold all rows of each of their words, from batches sorted by word."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        words = batch.column("word").to_numpy()
        if not len(words):
            continue
        cut = int(np.searchsorted(words, words[-1]))
        if cut or held and held[-1].column("word")[-1].as_py() != words[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that repeat an earlier one, and lines that pass all filters with another.

    The latter come with the word they share and, where an earlier line is
    among them, the most alike of these by parity bits.
    """
    for table in _word_groups(batches):
        columns = word, name, parity, _, size, place, doc = [table[c].to_numpy() for c in PREFIX_COLUMNS]
        order = np.lexsort((place & 0xFFFFFFFF, doc, size, parity, name, word))
        word, name, parity, more, size, place, doc = (column[order] for column in columns)
        size, depth, line = size.astype(np.int64), place >> 32, place & 0xFFFFFFFF
        again = size == 0
        again[1:] |= ((word[1:] == word[:-1]) & (name[1:] == name[:-1]) & (parity[1:] == parity[:-1])
                      & (size[1:] == size[:-1]))
        kept = np.flatnonzero(~again)
        kept = kept[np.lexsort((size[kept], word[kept]))]
        group, size, depth = word[kept], size[kept], depth[kept]
        turn = np.argsort(np.lexsort((line[kept], doc[kept])))
        bits, more = parity[kept].view(np.uint64), more[kept].view(np.uint64)
        near = np.zeros(len(kept), bool)
        best, partner = np.full(len(kept), 255, np.uint8), np.zeros(len(kept), np.int64)
        left = np.arange(len(kept))
        for step in range(1, len(kept)):
            left = left[left < len(kept) - step]
            right = left + step
            left = left[(group[left] == group[right]) & (size[left] >= SIMILARITY * size[right] - 1e-9)]
            if not len(left):
                break
            right = left + step
            total = size[left] + size[right]
            shared = np.ceil(SIMILARITY / (1 + SIMILARITY) * total - 1e-9)
            changed = np.where(size[left] >= LONG_LINE, more[left] ^ more[right], np.uint64(0))
            apart = np.bitwise_count(changed) + np.bitwise_count(bits[left] ^ bits[right] ^ changed)
            possible = ((np.minimum(size[left] - depth[left], size[right] - depth[right]) >= shared)
                        & (apart <= total - 2 * shared))
            pair = left[possible], right[possible]
            near[pair[0]] = near[pair[1]] = True
            for later, earlier in (pair, pair[::-1]):
                nearer = (turn[earlier] < turn[later]) & (apart[possible] < best[later])
                best[later[nearer]], partner[later[nearer]] = apart[possible][nearer], earlier[nearer]
        again, near = np.flatnonzero(again), np.flatnonzero(near)
        found, alone = np.concatenate([again, kept[near]]), np.concatenate([np.ones(len(again), bool), best[near] == 255])
        other = np.concatenate([again, kept[partner[near]]])
        yield pa.record_batch({
            "doc_id": pa.array(doc[found]), "line": pa.array(line[found]),
            "word": pa.array(word[found], mask=np.arange(len(found)) < len(again)),
            "apart": pa.array(np.concatenate([np.zeros(len(again), np.int32), best[near].astype(np.int32)]), mask=alone),
            "to_id": pa.array(doc[other], mask=alone), "to_line": pa.array(line[other], mask=alone)})


PARTNERS = "doc_id bigint, line bigint, word bigint, apart int, to_id bigint, to_line bigint"


def _whole_sets(rarity: np.ndarray) -> Callable:
    """The whole word set of each chosen line, once for every place that it is sent to."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, chosen = batch.column("doc_id").to_numpy(), batch.column("_chosen")
            for part in text_slices(batch.column("text")):
                owner, number, hashes, line = _line_words(part.data, part.starts)
                _, words, line = _ordered_sets(rarity, hashes, line)
                begin = np.searchsorted(owner, np.arange(len(part)))
                picked = chosen.slice(part.first, len(part))
                pairs = picked.flatten()
                text = np.repeat(np.arange(len(part)), picked.value_lengths().to_numpy())
                places = pairs.field("line").to_numpy()
                at = begin[text] + places
                low, high = np.searchsorted(line, at), np.searchsorted(line, at, "right")
                sets = {key: words[a:b].tobytes()
                        for key, a, b in zip(at.tolist(), low.tolist(), high.tolist())}
                yield pa.record_batch({
                    "to_id": pairs.field("to_id"), "to_line": pairs.field("to_line"),
                    "doc_id": pa.array(ids[part.first + text]), "line": pa.array(places),
                    "words": pa.array(map(sets.__getitem__, at.tolist()), pa.binary())})

    return rows


def _is_similar(some: frozenset, other: frozenset) -> bool:
    """Whether two word sets reach the similarity."""
    if min(len(some), len(other)) < SIMILARITY * max(len(some), len(other)) - 1e-9:
        return False
    shared = len(some & other)
    return shared >= SIMILARITY * (len(some) + len(other) - shared) - 1e-9


def _sent_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, tuple, frozenset]]:
    """Where each word set was sent to, the line that it belongs to, and its words."""
    for batch in batches:
        for to_id, to_line, doc, line, packed in zip(*(batch.column(c).to_pylist() for c in SET_COLUMNS)):
            yield (to_id, to_line), (doc, line), frozenset(memoryview(packed).cast("Q"))


def _line_verdicts(verdicts: list[tuple[int, int, bool]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("doc_id", "line", "similar"), row)) for row in verdicts], pa.schema(
        {"doc_id": pa.int64(), "line": pa.int64(), "similar": pa.bool_()}))


def _compared_with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each line is similar to the line that it was sent to, which comes first among those sent there."""
    verdicts, asked, own = [], None, frozenset()
    for to, sender, words in _sent_sets(batches):
        if to != asked:
            asked, own = to, words
        else:
            verdicts.append((*sender, _is_similar(words, own)))
            if len(verdicts) == VERDICT_ROWS:
                yield _line_verdicts(verdicts)
                verdicts = []
    yield _line_verdicts(verdicts)


def _compared_with_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines similar to any earlier line that was sent to the same word."""
    found, earlier, current = [], [], None
    for to, sender, words in _sent_sets(batches):
        if to != current:
            current, earlier = to, []
        if any(_is_similar(words, other) for other in earlier):
            found.append((*sender, True))
        earlier.append(words)
    yield _line_verdicts(found)


SET_COLUMNS = ("to_id", "to_line", "doc_id", "line", "words")
VERDICTS = "doc_id bigint, line bigint, similar boolean"
VERDICT_ROWS = 10_000


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``repeated``, the numbers (from 0) of its lines that an earlier line resembles.

    Lines without words never count as repeated.  Every row needs an id;
    rows that share one are taken for the same document.

    A line's word set is sent once, to the earlier line that looks most like it.
    If that one turns out to be different, the line is compared with all that
    share one of its prefix words.
    """
    shared_dir(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    rarity = word_rarity(texts)
    met = (texts.mapInArrow(_prefix_rows(rarity), PREFIX_ROWS).repartition("word").sortWithinPartitions("word")
           .mapInArrow(_partners, PARTNERS)
           .groupBy("doc_id").agg(
               F.collect_set(F.when(F.col("word").isNull(), F.col("line"))).alias("repeated"),
               F.collect_list(F.when(F.col("word").isNotNull(), F.struct("line", "word", "apart", "to_id", "to_line")))
               .alias("chosen"))
           .checkpoint())

    def sent(sends: DataFrame) -> DataFrame:
        """The word sets of ``sends`` (doc_id, line, to_id, to_line), by where they go, the earliest line first.

        All columns of the documents go along: this shuffle of the texts is then the same as that of the final
        join, and Spark runs it once.
        """
        chosen = sends.groupBy(F.col("doc_id").alias("_cut_id")).agg(
            F.collect_list(F.struct("line", "to_id", "to_line")).alias("_chosen"))
        return (documents.join(chosen, documents["doc_id"] == chosen["_cut_id"])
                .mapInArrow(_whole_sets(rarity), "to_id bigint, to_line bigint, doc_id bigint, line bigint, words binary")
                .repartition("to_id", "to_line").sortWithinPartitions("to_id", "to_line", "doc_id", "line"))

    near = met.select("doc_id", F.inline("chosen"))
    links = (near.where(F.col("apart").isNotNull()).groupBy("doc_id", "line")
             .agg(F.min(F.struct("apart", "to_id", "to_line")).alias("to")).select("doc_id", "line", "to.to_id", "to.to_line"))
    asked = links.select(F.col("to_id").alias("doc_id"), F.col("to_line").alias("line"), "to_id", "to_line").distinct()
    verdicts = sent(links.unionByName(asked)).mapInArrow(_compared_with_partner, VERDICTS)
    open_words = near.join(verdicts.where(~F.col("similar")), ["doc_id", "line"]).select("word").distinct()
    others = near.join(open_words, "word").select("doc_id", "line", F.col("word").alias("to_id"), F.lit(0).cast("bigint").alias("to_line"))
    similar = verdicts.where("similar").unionByName(sent(others).mapInArrow(_compared_with_all, VERDICTS))
    return (met.select("doc_id", F.explode("repeated").alias("line")).unionByName(similar.select("doc_id", "line"))
            .groupBy("doc_id").agg(F.collect_set("line").alias("repeated")))


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    kept = []
    for text, lines in zip(texts.to_pylist(), repeated.to_pylist()):
        if text is not None and lines:
            gone = set(lines)
            text = "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)
        kept.append(text)
    return pa.array(kept, pa.string())


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated lines, with ``n_chars`` of the text that is left.

    Every row stays, even one whose lines are all gone.  A NULL text stays
    NULL.  Rows without an id have no place in the order and stay as they are.
    """
    named = documents.where(F.col("doc_id").isNotNull())
    found = repeated_lines(named).select(F.col("doc_id").alias("_cut_id"), F.col("repeated").alias("_cut_lines"))
    joined = named.join(found, named["doc_id"] == found["_cut_id"], "left")
    is_cut = F.col("_cut_lines").isNotNull()
    left = joined.withColumn("_left", _without_lines(F.when(is_cut, F.col("text")), F.col("_cut_lines")))
    cut = left.withColumns({"text": F.when(is_cut, F.col("_left")).otherwise(F.col("text")),
                            "n_chars": F.when(is_cut, F.length("_left").cast("bigint")).otherwise(F.col("n_chars"))})
    return cut.select(*documents.columns).unionByName(documents.where(F.col("doc_id").isNull()))
