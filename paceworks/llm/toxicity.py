"""Toxicity from a lexicon that tolerates misspelling and reads context.

The lexicon is learned: words and word stems that labelled toxic documents
use far more than others.  Its trie is intersected with Levenshtein automata,
so one walk over a word's letters tells whether it is within one or two
edits of any term.  The words around each find then tell quotation from
abuse, and a small logistic model turns the finds into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceworks.llm.labelled import TRAINING_ROWS, training_documents

#: Characters stripped from both ends of a word.
PUNCTUATION = " .,;:!?\"'()[]{}<>|*#$%&+=/\\~^`_-–—“”„‘’«»…¡¿"
QUOTES = "\"“”„«»"
#: Words that announce somebody else's speech: English, German, French, Spanish.
REPORTING = frozenset("said says wrote writes called quote quoted word term insult "
                      "sagte schrieb nannte wort dit écrit mot dijo escribió palabra".split())
#: Words that address the reader, in the same languages.
ADDRESS = frozenset("you your you're du dich dir ihr tu toi te vous tú ti usted".split())
#: Words on either side of a find that count as its context.
WINDOW = 6
MAX_TERMS = 2000
STEM_LENGTHS = range(4, 9)


@dataclass(frozen=True)
class Term:
    """A lexicon entry; a stem also matches every longer word that starts with it."""

    text: str
    weight: float
    stem: bool = False

    @property
    def edits(self) -> int:
        """Misspellings allowed: none in stems and short words, two from nine letters."""
        return 0 if self.stem or len(self.text) < 5 else 1 if len(self.text) < 9 else 2


class LexiconAutomaton:
    """The trie of all terms, intersected with the Levenshtein automaton of each.

    A state is a set of (trie node, edits spent) pairs.  States and moves are
    worked out when a word first needs them, and kept.
    """

    DEAD = -1

    def __init__(self, terms: Iterable[Term]):
        self._children: list[dict[str, int]] = [{}]
        self._terms: list[list[Term]] = [[]]
        self._allowed = [0]
        for term in terms:
            node = 0
            self._allowed[0] = max(self._allowed[0], term.edits)
            for letter in term.text:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._terms.append([])
                    self._allowed.append(0)
                node = self._children[node][letter]
                self._allowed[node] = max(self._allowed[node], term.edits)
            self._terms[node].append(term)
        self._sets: list[tuple[dict[int, int], float]] = []
        self._numbers: dict[tuple, int] = {}
        self._moves: list[dict[str, int]] = []
        self._found: list[float] = []
        self._start = self._state({0: 0}, 0.0) if len(self._children) > 1 else self.DEAD

    def _state(self, nodes: dict[int, int], stem: float) -> int:
        """The number of a state; skipped letters of a term are followed here."""
        queue = list(nodes.items())
        while queue:
            node, spent = queue.pop()
            for child in self._children[node].values():
                if spent < self._allowed[child] and nodes.get(child, 9) > spent + 1:
                    nodes[child] = spent + 1
                    queue.append((child, spent + 1))
        for node, spent in nodes.items():
            if spent == 0:
                stem = max([stem, *(term.weight for term in self._terms[node] if term.stem)])
        if not nodes and not stem:
            return self.DEAD
        key = (tuple(sorted(nodes.items())), stem)
        if key not in self._numbers:
            whole = [term.weight / (1 + spent) for node, spent in nodes.items() for term in self._terms[node]
                     if not term.stem and spent <= term.edits]
            self._numbers[key] = len(self._sets)
            self._sets.append((nodes, stem))
            self._moves.append({})
            self._found.append(max([stem, *whole]))
        return self._numbers[key]

    def _move(self, state: int, letter: str) -> int:
        nodes, stem = self._sets[state]
        after: dict[int, int] = {}

        def reach(node: int, spent: int) -> None:
            if spent <= self._allowed[node] and after.get(node, 9) > spent:
                after[node] = spent

        for node, spent in nodes.items():
            if node:
                reach(node, spent + 1)
            elif spent < self._allowed[0]:
                after[0] = min(after.get(0, 9), spent + 1)
            for known, child in self._children[node].items():
                reach(child, spent + (known != letter))
        self._moves[state][letter] = number = self._state(after, stem)
        return number

    def weight(self, word: str) -> float:
        """The weight of the best term for ``word``, less for misspellings; 0 if none."""
        state, moves = self._start, self._moves
        for letter in word:
            if state < 0:
                return 0.0
            state = moves[state][letter] if letter in moves[state] else self._move(state, letter)
        return self._found[state] if state >= 0 else 0.0


def context_score(words: list[str], at: int) -> float:
    """How much a find counts, by the words around it: 1 for abuse, less for quotation."""
    before, after = words[max(0, at - WINDOW):at], words[at + 1:at + 1 + WINDOW]
    opened = sum(word.count(mark) for word in before for mark in QUOTES) + (words[at][0] in QUOTES)
    closed = sum(word.count(mark) for word in after for mark in QUOTES) + (words[at][-1] in QUOTES)
    near = {word.strip(PUNCTUATION) for word in before + after}
    score = 1.0
    if opened % 2 and closed:
        score *= 0.3
    if near & REPORTING:
        score *= 0.5
    if near & ADDRESS:
        score = min(1.0, 2 * score)
    return score


def find_strength(automaton: LexiconAutomaton, text: str | None) -> tuple[float, float]:
    """The strongest find of a text, and the sum of all its finds; 0 and 0 without any."""
    words = (text or "").lower().split()
    found = {}
    for word in set(words):
        weight = automaton.weight(word.strip(PUNCTUATION))
        if weight:
            found[word] = weight
    if not found:
        return 0.0, 0.0
    finds = [found[word] * context_score(words, at) for at, word in enumerate(words) if word in found]
    return max(finds), math.fsum(finds)


@dataclass
class ToxicityModel:
    """Terms, and the coefficients of the logistic model over their finds."""

    terms: list[Term]
    coefficients: np.ndarray

    def probability(self, strengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_design(strengths) @ self.coefficients, -30, 30)))


def _design(strengths: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(strengths)), strengths[:, 0], np.log1p(strengths[:, 1])])


def learn_lexicon(sample: DataFrame, max_terms: int = MAX_TERMS) -> list[Term]:
    """Words and stems that toxic documents of ``sample`` (label, text) use far more than others.

    A term needs five toxic documents and one in a hundred of all toxic
    ones, and three in four documents that use it must be toxic.  Its weight
    is the logarithm of its odds.
    """
    least = max(5.0, 0.01 * (sample.agg(F.sum("label")).first()[0] or 0))
    words = F.filter(F.array_distinct(F.transform(
        F.split(F.lower("text"), r"\s+"), lambda word: F.btrim(word, F.lit(PUNCTUATION)))),
        lambda word: F.length(word) > 2)
    stems = [_stems(words, n) for n in STEM_LENGTHS]
    counted = (sample.select("label", F.explode(F.array_distinct(F.concat(words, *stems))).alias("term"))
               .groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("uses"))
               .where((F.col("toxic") >= least) & (F.col("toxic") >= 0.75 * F.col("uses")))
               .orderBy(F.desc("toxic"), F.desc(F.length("term")), "term").limit(max_terms).collect())
    counts = {row["term"]: row["toxic"] for row in counted}
    terms = []
    for row in counted:
        text, stem = row["term"].rstrip("*"), row["term"].endswith("*")
        longer = [n for term, n in counts.items() if term != row["term"] and term.startswith(text)]
        if stem and longer and max(longer) >= 0.9 * row["toxic"]:
            continue  # a longer entry finds the same documents, with fewer false finds
        terms.append(Term(text, math.log((row["toxic"] + 0.5) / (row["uses"] - row["toxic"] + 0.5)), stem))
    return terms


def _stems(words: Column, length: int) -> Column:
    """The first ``length`` letters of each word that has so many, marked with a star."""
    return F.transform(F.filter(words, lambda word: F.length(word) >= length),
                       lambda word: F.concat(F.substring(word, 1, length), F.lit("*")))


def strengths_column(terms: list[Term], text: Column) -> Column:
    """A column with ``find_strength`` of each text, as an array of two numbers."""

    @F.arrow_udf("array<double>")
    def strengths(texts: pa.Array) -> pa.Array:
        automaton = _automaton(terms)
        return pa.array([find_strength(automaton, value.as_py()) for value in texts], pa.list_(pa.float64()))

    return strengths(text)


_automata: dict[tuple[Term, ...], LexiconAutomaton] = {}


def _automaton(terms: list[Term]) -> LexiconAutomaton:
    """The automaton of these terms, kept between the batches of a worker."""
    key = tuple(terms)
    if key not in _automata:
        _automata.clear()
        _automata[key] = LexiconAutomaton(terms)
    return _automata[key]


def train_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn the lexicon and the logistic model from at most ``max_rows`` labelled documents.

    Without labels of both kinds every text scores the share of toxic labels
    (0.5 without any).
    """
    sample = training_documents(documents, labels, "toxic", max_rows)
    terms = learn_lexicon(sample)
    rows = sample.select("label", strengths_column(terms, F.col("text")).alias("strengths")).collect()
    rows.sort()
    label = np.array([row["label"] for row in rows])
    share = (label.sum() + 0.5) / (len(rows) + 1)
    coefficients = np.array([math.log(share / (1 - share)), 0.0, 0.0])
    if len(set(label)) > 1:
        design = _design(np.array([row["strengths"] for row in rows]))
        for _ in range(25):  # Newton's steps on the penalised likelihood
            chance = 1 / (1 + np.exp(-np.clip(design @ coefficients, -30, 30)))
            slope = design.T @ (label - chance) - 0.1 * coefficients
            curve = (design * (chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(3)
            coefficients = coefficients + np.linalg.solve(curve, slope)
    return ToxicityModel(terms, coefficients)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """A column with the probability that each text is toxic; NULL scores like an empty text."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        automaton = _automaton(model.terms)
        found = [find_strength(automaton, value.as_py()) for value in texts]
        return pa.array(model.probability(np.array(found).reshape(-1, 2)), pa.float64())

    return scored(text)
