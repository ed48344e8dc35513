"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

Works on the merge (BPE) kind of SentencePiece model with byte fallback.  An
agenda holds the possible merges of neighbouring symbols; the best comes first.
With dropout, each merge that comes up is skipped at the given rate, by numbers
drawn from the seed, the document and the word's place in it.  So every
occurrence of a word has a segmentation of its own, which is the same in every
run and still decodes to the same text.

The words of many texts are merged in step: in every step, each word takes the
best item of its own agenda.  So a task's work is a few operations on whole
arrays, not one for each word.  A word that occurs often is merged once for all
occurrences without a skipped merge.
"""

from __future__ import annotations

import heapq
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paceworks.llm.textbatch import mixed

SPACE = "▁"
#: Stands for a literal "▁" of the text, which is encoded as its bytes. No valid text holds it.
LITERAL = "\ud800"
#: Units up to each of these lengths are merged together; a longer one on its own, with its agenda in a heap.
UNIT_WIDTHS = (4, 8, 12, 20, 32)
#: Units merged at a time, and characters of texts taken together.
UNIT_BLOCK, TEXT_BLOCK = 50_000, 1 << 19
#: Distinct units of each width that a worker keeps merged; at least a block.
KEPT_UNITS = 1 << 17
NO_MERGE = np.int32(2**31 - 1)
#: Symbols from here on are characters that no piece holds.
FOREIGN = 1 << 21

#: Ways to cut a text into units that no piece crosses, finest first.
UNIT_PATTERNS = (
    re.compile(rf"{SPACE}*(?:[^\W\d_]+|\d|(?:[^\w{SPACE}]|_)+)|{SPACE}+"),
    re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+"),
    re.compile(r".+", re.DOTALL),
)


class KeptUnits:
    """Units merged without dropout: their symbols, what they merge to, and after how many merges.

    When ``KEPT_UNITS`` are held, all make room for new ones.
    """

    def __init__(self, width: int):
        self.rows, self.merged = (np.empty((KEPT_UNITS, width), np.int32) for _ in range(2))
        self.merges = np.empty(KEPT_UNITS, np.int64)
        self._places: dict[int, int] = {}

    def places(self, hashes: np.ndarray, rows: np.ndarray, merge: Callable) -> np.ndarray:
        """Where the units with these distinct hashes are held; ``merge`` is applied to new ones."""
        found = np.array([self._places.get(one, -1) for one in hashes.tolist()], np.int64)
        if len(self._places) + np.count_nonzero(found < 0) > KEPT_UNITS:
            self._places.clear()
            found[:] = -1
        fresh = np.flatnonzero(found < 0)
        found[fresh] = at = np.arange(len(self._places), len(self._places) + len(fresh))
        self._places.update(zip(hashes[fresh].tolist(), at.tolist()))
        self.rows[at] = rows[fresh]
        for some, merged, number in merge(rows[fresh]):
            self.merged[at[some]], self.merges[at[some]] = merged, number
        return found


class PieceCodec:
    """Encodes texts to piece ids and back, for one model file's bytes."""

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        known = SentencePieceProcessor(model_proto=model)
        scores: dict[str, float] = {}
        ids: dict[str, int] = {}
        self._surface: list[bytes] = []
        self._bytes: dict[int, int] = {}
        for number in range(len(known)):
            piece = known.id_to_piece(number)
            if known.is_byte(number):
                value = int(piece[3:-1], 16)
                self._bytes[value] = number
                self._surface.append(bytes([value]))
            elif known.is_control(number) or known.is_unknown(number) or known.is_unused(number):
                self._surface.append(b"")
            else:
                scores[piece] = known.get_score(number)
                ids[piece] = number
                self._surface.append(piece.replace(SPACE, " ").encode())
        if len(self._bytes) < 256:
            raise ValueError("the model has no byte fallback, so it cannot encode every text losslessly")
        self._units = next(p for p in UNIT_PATTERNS if all(p.fullmatch(piece) for piece in scores))
        self._seed = mixed(np.array([seed % 2**64], np.uint64))
        self._dropout = dropout
        self._kept = {width: KeptUnits(width) for width in UNIT_WIDTHS}
        # Pieces are numbered by rank, the best first; the characters that only occur inside pieces follow.
        ranked = sorted(scores, key=lambda piece: (-scores[piece], ids[piece]))
        self._names = [*ranked, *sorted({char for piece in ranked for char in piece} - set(ranked))]
        number = {name: at for at, name in enumerate(self._names)}
        self._ids = np.full(len(self._names), -1, np.int32)
        self._ids[:len(ranked)] = [ids[piece] for piece in ranked]
        self._symbols = np.arange(FOREIGN, FOREIGN + 0x110000, dtype=np.int64)
        for name, at in number.items():
            if len(name) == 1:
                self._symbols[ord(name)] = at
        pairs = {number[piece[:cut]] << 22 | number[piece[cut:]]: number[piece] for piece in ranked
                 for cut in range(1, len(piece)) if piece[:cut] in number and piece[cut:] in number}
        self._pairs = np.array([*sorted(pairs), 2**62], np.int64)
        self._merged = np.array([*(pairs[pair] for pair in sorted(pairs)), NO_MERGE], np.int32)

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        """The piece ids of a text; an empty text has none.  Dropout depends on the key."""
        return self.encode_all([text], [key])[0]

    def encode_all(self, texts: Sequence[str], keys: Sequence[int]) -> list[np.ndarray]:
        """The piece ids of each text."""
        marked = [SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE) if text else "" for text in texts]
        sizes = [np.fromiter(map(len, self._units.findall(text)), np.int64) for text in marked]
        states = mixed(self._seed ^ np.array([key % 2**64 for key in keys], np.uint64))
        drawn = np.concatenate([mixed(state + np.arange(len(size), dtype=np.uint64)) for state, size in zip(states, sizes)])
        symbols = self._symbols[np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)]
        size = np.concatenate(sizes)
        starts = np.cumsum(size) - size
        kept, left = [], np.zeros(len(size), np.int64)
        for low in range(0, len(size), UNIT_BLOCK):
            block = slice(low, low + UNIT_BLOCK)
            found, left[block] = self._merge_units(symbols, starts[block], size[block], drawn[block])
            kept.append(found)
        ends = np.cumsum([len(one) for one in sizes])
        merged = np.concatenate([[0], np.cumsum(left)])[ends]
        ids, at = self._piece_ids(np.concatenate(kept) if kept else symbols)
        return np.split(ids, at[merged[:-1]])

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids, without the space that encoding puts first."""
        return b"".join(map(self._surface.__getitem__, ids)).decode("utf-8", "replace")[1:]

    def _best(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbouring symbols merge to, which is also its rank; NO_MERGE if none."""
        pair = left.astype(np.int64) << 22 | right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._merged[at], NO_MERGE)

    def _is_skipped(self, drawn: np.ndarray, merges: np.ndarray | int) -> np.ndarray:
        """Whether dropout skips the merges with these numbers, by a hash of the seed, document, place and number."""
        skip = mixed(drawn + np.uint64(0x9E3779B97F4A7C15) * np.asarray(merges + 1, np.uint64))
        return (skip >> np.uint64(11)) * 2.0**-53 < self._dropout

    def _merge_units(self, symbols: np.ndarray, starts: np.ndarray, size: np.ndarray, drawn: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left of all units in a row, and how many each has."""
        left, parts = np.zeros(len(size), np.int64), []
        width = np.searchsorted(UNIT_WIDTHS, size)
        for at in np.flatnonzero(np.bincount(width, minlength=len(UNIT_WIDTHS) + 1)):
            units = np.flatnonzero(width == at)
            if at < len(UNIT_WIDTHS):
                parts += self._merge_together(symbols, units, starts[units], size[units], drawn[units], UNIT_WIDTHS[at])
            else:
                parts += [(units[n:n + 1], np.array([self._merge_long(symbols[starts[one]:starts[one] + size[one]], drawn[one])]))
                          for n, one in enumerate(units.tolist())]
        for units, rows in parts:
            left[units] = (rows >= 0).sum(1)
        starts, found = np.cumsum(left) - left, np.zeros(left.sum(), np.int64)
        for units, rows in parts:
            row, column = np.nonzero(rows >= 0)
            found[starts[units[row]] + column] = rows[row, column]
        return found, left

    def _merge_together(self, symbols: np.ndarray, units: np.ndarray, starts: np.ndarray, size: np.ndarray,
                        drawn: np.ndarray, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge many units in step.  Symbols stand in rows that are filled up with -1.

        Equal units are merged once without dropout, and kept for later texts.  Units for which no merge on that way is skipped share
        the result; only the others are merged on their own.
        """
        columns = np.arange(width)
        rows = np.where(columns < size[:, None], symbols[np.minimum(starts[:, None] + columns, len(symbols) - 1)], -1).astype(np.int32)
        hashes = mixed((rows.astype(np.uint64) * mixed(columns.astype(np.uint64) + np.uint64(1))).sum(1, dtype=np.uint64))
        distinct, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        kept = self._kept[width]
        place = kept.places(distinct, rows[first], self._merge_rows)[same]
        own = (rows != kept.rows[place]).any(1)  # different units with one hash
        if self._dropout:
            merges = kept.merges[place]
            for number in range(merges.max(initial=0)):
                open_ = np.flatnonzero((merges > number) & ~own)
                own[open_[self._is_skipped(drawn[open_], number)]] = True
        done = [(units[~own], kept.merged[place[~own]])]
        units = units[own]
        return done + [(units[some], merged) for some, merged, _ in self._merge_rows(rows[own], drawn[own])]

    def _merge_rows(self, rows: np.ndarray, drawn: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Indexes of rows, what they merge to, and after how many merges, skipped ones included.

        Each row takes the best item of its agenda, which is a row of ranks, and skips or merges it.  Nothing
        is skipped where ``drawn`` is None.
        """
        width, merges = rows.shape[1], 0
        units, columns = np.arange(len(rows)), np.arange(width)
        agenda = np.full(rows.shape, NO_MERGE)
        agenda[:, :-1] = np.where(rows[:, 1:] >= 0, self._best(rows[:, :-1], np.maximum(rows[:, 1:], 0)), NO_MERGE)
        while len(units):
            place = agenda.argmin(1)
            every = np.arange(len(units))
            best = agenda[every, place]
            going = best < NO_MERGE
            if not going.all():
                yield units[~going], rows[~going], merges
                units, rows, agenda, place, best = (x[going] for x in (units, rows, agenda, place, best))
                drawn = drawn if drawn is None else drawn[going]
                every = every[:len(units)]
            skipped = np.zeros(len(units), bool) if drawn is None else self._is_skipped(drawn, merges)
            merges += 1
            agenda[every[skipped], place[skipped]] = NO_MERGE
            at = every
            if skipped.any():
                at, place, best = every[~skipped], place[~skipped], best[~skipped]
            behind = columns[:-1] > place[:, None]
            for table, filler in ((rows, -1), (agenda, NO_MERGE)):
                some = table if at is every else table[at]
                some[:, :-1] = np.where(behind, some[:, 1:], some[:, :-1])
                some[:, -1] = filler
                if at is not every:
                    table[at] = some
            rows[at, place] = best
            before, after = place > 0, rows[at, np.minimum(place + 1, width - 1)]
            agenda[at[before], place[before] - 1] = self._best(rows[at[before], place[before] - 1], best[before])
            more = (place + 1 < width) & (after >= 0)
            agenda[at, place] = NO_MERGE
            agenda[at[more], place[more]] = self._best(best[more], after[more])

    def _merge_long(self, unit: np.ndarray, drawn: np.uint64) -> list[int]:
        """The same merges for one long unit, with the agenda in a heap and the symbols in a linked list."""
        symbols = unit.tolist()
        count = len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        skipped = self._is_skipped(drawn, np.arange(3 * count)) if self._dropout else np.zeros(3 * count, bool)
        firsts = self._best(unit[:-1], unit[1:])
        agenda = [(best, left, symbols[left], symbols[left + 1]) for left, best in enumerate(firsts.tolist()) if best < NO_MERGE]
        heapq.heapify(agenda)
        merges = 0

        def offer(left: int) -> None:
            if left >= 0 and after[left] < count:
                pair = symbols[left] << 22 | symbols[after[left]]
                at = bisect_left(self._pairs, pair)
                if self._pairs[at] == pair:
                    heapq.heappush(agenda, (int(self._merged[at]), left, symbols[left], symbols[after[left]]))

        while agenda:
            best, left, own, other = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] != own or right >= count or symbols[right] != other:
                continue
            merges += 1
            if skipped[merges - 1]:
                continue
            symbols[left], symbols[right] = best, -1
            after[left] = after[right]
            if after[right] < count:
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return [symbol for symbol in symbols if symbol >= 0]

    def _piece_ids(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of symbols, and where each symbol's ids start; a symbol that is no piece gives its bytes."""
        inside = symbols < FOREIGN
        ids = np.where(inside, self._ids[np.where(inside, symbols, 0)], -1)
        spelled = {}
        for symbol in np.unique(symbols[ids < 0]).tolist():
            char = self._names[symbol] if symbol < FOREIGN else chr(symbol - FOREIGN)
            spelled[symbol] = [self._bytes[byte] for byte in char.replace(LITERAL, SPACE).encode()]
        size = np.ones(len(symbols), np.int64)
        others = np.flatnonzero(ids < 0)
        size[others] = [len(spelled[symbol]) for symbol in symbols[others].tolist()]
        starts = np.concatenate([[0], np.cumsum(size)])
        found = np.repeat(ids, size).astype(np.int32)
        if len(others):
            own = np.repeat(ids < 0, size)
            found[own] = [piece for symbol in symbols[others].tolist() for piece in spelled[symbol]]
        return found, starts


_codecs: dict[tuple, PieceCodec] = {}


def _codec(model: bytes, dropout: float, seed: int) -> PieceCodec:
    """The codec of a model, kept between the batches of a worker."""
    key = (crc32(model), dropout, seed)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(model, dropout, seed)
    return _codecs[key]


def _text_blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``TEXT_BLOCK`` characters each, or of one longer text."""
    ends = np.cumsum([size or 0 for size in pc.utf8_length(texts).to_pylist()])
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + TEXT_BLOCK, "right")))
        yield low, high
        low = high


def encoder(model: bytes, dropout: float = 0.1, seed: int = 0) -> Callable[[Column, Column], Column]:
    """A function from a text column and a document key to a struct column.

    It holds the piece ``ids`` and ``lossless``, whether they decode to the
    text again.  Dropout is drawn anew for every key and place in the text, so
    a word's segmentation varies within and between documents; a NULL key is a
    key like any other.  A NULL text gives NULL ids, an empty text no ids.
    """

    @F.arrow_udf("struct<ids: array<int>, lossless: boolean>")
    def encoded(texts: pa.Array, keys: pa.Array) -> pa.Array:
        codec = _codec(model, dropout, seed)
        rows, lossless = [], []
        for low, high in _text_blocks(texts):
            some = [text or "" for text in texts.slice(low, high - low).to_pylist()]
            rows += codec.encode_all(some, keys.slice(low, high - low).to_pylist())
            lossless += [codec.decode(row.tolist()) == text for row, text in zip(rows[low:], some)]
        starts = np.concatenate([[0], np.cumsum([len(row) for row in rows], dtype=np.int64)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])),
                                       mask=texts.is_null())
        return pa.StructArray.from_arrays([ids, pa.array(lossless, pa.bool_())], ["ids", "lossless"])

    return lambda text, key: encoded(text, F.xxhash64(key))


def decoder(model: bytes) -> Callable[[Column], Column]:
    """A function from a column of piece ids to a column of texts; NULL gives NULL."""

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        codec = _codec(model, 0.0, 0)
        return pa.array([codec.decode(row.values.to_numpy().tolist()) if row.is_valid else None for row in ids],
                        pa.string())

    return decoded
