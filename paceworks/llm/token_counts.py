"""Token counts of whole texts, without their token ids.

A byte-level BPE tokenizer merges only inside pre-tokens.  So each distinct
pre-token of a batch is tokenized once and its pieces are counted.  These
counts are joined to the pre-token frequencies of every document and summed.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The pre-token pattern of byte-level BPE tokenizers, right for texts of ``PLAIN`` characters.
PRE_TOKENS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Latin, Greek and Cyrillic letters, digits and common punctuation.  Python and the tokenizer's library
#: class them alike; a text with any other character is cut by the library, which is slower.
PLAIN = re.compile("[\0-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u0556\u2010-\u2027]*")
CACHED_PIECES = 500_000
SLICE_TEXTS = 200


class PieceCounter:
    """Counts the tokens of texts, for the JSON definition of a byte-level BPE tokenizer."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        if (parts["model"]["type"], split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True),
                parts["normalizer"]) != ("BPE", "ByteLevel", False, True, None):
            raise ValueError("only byte-level BPE tokenizers without a normalizer can be counted by pre-token")
        added = parts["added_tokens"]
        if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added):
            raise ValueError("added tokens that take in neighbouring text are not supported")
        names = sorted((token["content"] for token in added), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, names))) if names else None
        self._tokenizer = Tokenizer.from_str(definition)
        self._pieces: dict[str, int] = {}

    def _pre_tokens(self, text: str) -> list[str]:
        if PLAIN.fullmatch(text):
            return PRE_TOKENS.findall(text)
        return [text[low:high] for _, (low, high) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens per text; a special token's string counts as that one token."""
        frequencies, totals = [], []
        for text in texts:
            parts = self._special.split(text) if self._special else [text]
            totals.append(len(parts) - 1)
            frequencies.append(Counter(token for part in parts for token in self._pre_tokens(part))
                               if len(parts) > 1 else Counter(self._pre_tokens(text)))
        pieces = self._pieces
        fresh = set().union(*frequencies) - pieces.keys()
        for token in fresh:
            pieces[token] = sum(len(self._tokenizer.model.tokenize(mapped))
                                for mapped, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(token))
        totals = [total + sum(map(int.__mul__, map(pieces.__getitem__, found), found.values()))
                  for total, found in zip(totals, frequencies)]
        if len(pieces) > CACHED_PIECES:
            pieces.clear()
        return totals


_counters: dict[int, PieceCounter] = {}


def token_count(definition: str, text: Column) -> Column:
    """A column with the number of tokens of each text; NULL counts as empty."""

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        key = hash(definition)
        if key not in _counters:
            _counters.clear()
            _counters[key] = PieceCounter(definition)
        totals: list[int] = []
        for low in range(0, len(texts), SLICE_TEXTS):
            totals += _counters[key].counts([value or "" for value in texts.slice(low, SLICE_TEXTS).to_pylist()])
        return pa.array(totals, pa.int64())

    return counted(text)
