"""Benchmark passages in documents, by Wu-Manber search over words.

The patterns are windows of consecutive words of the benchmark items.  A
table of word pairs says how far the search may jump from where it stands;
most pairs occur in no pattern, so most words of a document are never looked
at.  Where a pair ends some pattern, the patterns in its bucket are compared
word by word.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
#: The benchmark is searched in blocks of about so many characters, and a worker keeps the tables of so many blocks.
BLOCK_CHARS, KEPT_BLOCKS = 1_000_000, 4
#: Letters, digits and everything beyond ASCII make up words; A-Z count as a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class PhraseSearch:
    """Shift table, buckets and patterns of one pattern length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]]):
        self._patterns = patterns
        self._length = length = len(next(iter(patterns)))
        self._block = block = min(2, length)
        self._shifts: dict[tuple[bytes, ...], int] = {}
        self._buckets: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)
        for pattern in patterns:
            for end in range(block, length + 1):
                pair = pattern[end - block:end]
                self._shifts[pair] = min(length - end, self._shifts.get(pair, length))
            self._buckets[pattern[-block:]].append(pattern)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Start, end and items of every occurrence."""
        length, block, shifts = self._length, self._block, self._shifts
        jump, end = length - block + 1, length
        while end <= len(words):
            shift = shifts.get(tuple(words[end - block:end]), jump)
            if not shift:
                for pattern in self._buckets[tuple(words[end - block:end])]:
                    if pattern[0] == words[end - length] and pattern == tuple(words[end - length:end]):
                        yield end - length, end, self._patterns[pattern]
                shift = 1
            end += shift


def phrase_searches(items: list[tuple[str, str | None]], window: int = WINDOW_WORDS) -> list[PhraseSearch]:
    """One search per pattern length; an item shorter than the window is one pattern."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = plain_words(text)
        for at in range(max(1, len(words) - window + 1)) if words else ():
            pattern = tuple(words[at:at + window])
            by_length[len(pattern)][pattern].add(item)
    return [PhraseSearch(dict(patterns)) for patterns in by_length.values()]


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Starts and ends, in turn, of the union of spans."""
    union: list[int] = []
    for start, end in sorted(spans):
        if union and start <= union[-1]:
            union[-1] = max(union[-1], end)
        else:
            union += [start, end]
    return union


_searches: dict[str, list[PhraseSearch]] = {}


def _searches_of(block: str, items: Broadcast, window: int) -> list[PhraseSearch]:
    """The search tables of a block, kept between the batches of a worker; the oldest make room for new ones."""
    if block not in _searches:
        while len(_searches) >= KEPT_BLOCKS:
            del _searches[next(iter(_searches))]
        _searches[block] = phrase_searches(items.value, window)
    return _searches[block]


def _block_search(items: Broadcast, window: int, text: Column, found: Column) -> Column:
    """Add one block's occurrences to what earlier blocks found."""
    block = uuid.uuid4().hex

    @F.arrow_udf("struct<n_words: bigint, spans: array<int>, items: array<string>>")
    def searched(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        searches = _searches_of(block, items, window)
        rows = []
        for value, before in zip(texts, earlier.to_pylist()):
            words = plain_words(value.as_py())
            spans, names = [], set()
            for search in searches:
                for start, end, matched in search.find(words):
                    spans.append((start, end))
                    names |= matched
            if before:
                spans += zip(before["spans"][::2], before["spans"][1::2])
                names.update(before["items"])
            rows.append({"n_words": len(words), "spans": _merged(spans), "items": sorted(names)})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int32())),
                                         ("items", pa.list_(pa.string()))]))

    return searched(text, found)


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str | None]]]:
    """Ids and texts of the benchmark's items, in blocks of bounded size; at least one block."""
    block, size, some = [], 0, False
    rows = benchmark.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string"), "text")
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(item) + len(text or "")
        if size >= block_chars:
            yield block
            block, size, some = [], 0, True
    if block or not some:
        yield block


def benchmark_overlap(benchmark: DataFrame, text: Column, window: int = WINDOW_WORDS,
                      block_chars: int = BLOCK_CHARS) -> Column:
    """A struct column: ``n_words`` of the text, ``spans`` (starts and ends, in turn, of the words
    that lie in benchmark windows) and ``items`` (sorted ids of the items found, as text).

    A NULL or empty text has no words; neither does a benchmark item without
    words match anything.  Items that share an id count as one.

    The driver holds one block of the benchmark at a time.  Each block goes to the executors as a broadcast
    of bounded size, and every text is searched for all of them in turn.
    """
    found = F.lit(None).cast("struct<n_words: bigint, spans: array<int>, items: array<string>>")
    for block in _blocks(benchmark, block_chars):
        found = _block_search(benchmark.sparkSession.sparkContext.broadcast(block), window, text, found)
    return found


def hit_words(overlap: Column) -> Column:
    """How many words lie in benchmark windows."""
    spans = overlap["spans"]
    return F.aggregate(F.transform(spans, lambda end, at: F.when(at % 2 == 1, end).otherwise(-end).cast("bigint")),
                       F.lit(0).cast("bigint"), lambda total, value: total + value)


def is_contaminated(overlap: Column) -> Column:
    """Whether benchmark windows cover at least a twentieth of the words."""
    return (hit_words(overlap) > 0) & (20 * hit_words(overlap) >= overlap["n_words"])
