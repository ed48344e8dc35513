"""Text operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from paceworks.llm import decontamination, jobs, line_dedup, pieces, quality, simhash, textbatch, token_counts, toxicity
from tests.conftest import data_dir

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, word string"
ODD_TEXTS = [None, "", " \n\t ", "one", "a▁b  c\r\n1é𐍈", "<|endoftext|>x <|endoftext|>", "Ω漢字 12³½ ✓ z", "ab " * 40_000, "x" * 5_000]


def _documents(spark, texts):
    """Documents with an extra column named like an output; ids follow the order of the texts."""
    return spark.createDataFrame([(at, text, None, None, None, "extra", "extra") for at, text in enumerate(texts)], DOCUMENT)


def _words(random_, n):
    return " ".join(random_.choice("abcdefghij") + random_.choice("klmnop") + str(random_.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def model():
    return jobs.tokenizer_file("piece_bpe_32k.model")


def test_pieces_equal_the_library_without_dropout_and_always_decode(model):
    from sentencepiece import SentencePieceProcessor
    library, plain = SentencePieceProcessor(model_proto=model), pieces.PieceCodec(model)
    dropped = [pieces.PieceCodec(model, 0.3, seed) for seed in (1, 2)]
    for text in [text for text in ODD_TEXTS if text is not None]:
        ids = plain.encode(text).tolist()
        if "▁" not in text:
            assert ids == library.encode(text)
        assert plain.decode(ids) == text
        for codec in dropped:
            assert codec.decode(codec.encode(text, 1).tolist()) == text
    text = "Segmentations of considerable words vary with the seed"
    assert len({bytes(codec.encode(text)) for codec in [plain, *dropped]}) == 3


def test_dropout_varies_within_and_between_documents(model):
    from sentencepiece import SentencePieceProcessor
    word, codec = "considerable", pieces.PieceCodec(model, 0.1, 1)
    text = " ".join([word] * 2000)
    rows = [codec.encode(text, key).tobytes() for key in range(3)]
    assert len(set(rows)) == 3 and rows[:2] == [
        one.tobytes() for one in pieces.PieceCodec(model, 0.1, 1).encode_all([text, text], [0, 1])]
    assert len({codec.encode(word, key).tobytes() for key in range(300)}) > 5
    sampled = SentencePieceProcessor(model_proto=model).encode(text, enable_sampling=True, alpha=0.1, nbest_size=-1)
    assert abs(len(rows[0]) / 4 / len(sampled) - 1) < 0.1


def test_encoded_documents_are_lossless(spark, model):
    rows = jobs.encode_documents(_documents(spark, ODD_TEXTS)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(row["lossless"] for row in rows)
    assert {row["doc_id"]: row["ids"] for row in rows}[0] is None


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    definition = jobs.tokenizer_file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(definition)
    got = _documents(spark, ODD_TEXTS).select("doc_id", token_counts.token_count(definition, F.col("text")).alias("n"))
    want = {at: len(library.encode(text or "", add_special_tokens=False)) for at, text in enumerate(ODD_TEXTS)}
    assert {row["doc_id"]: row["n"] for row in got.collect()} == want


def test_plain_characters_are_classed_like_the_tokenizer_does():
    from tokenizers import Tokenizer
    cut = Tokenizer.from_str(jobs.tokenizer_file("byte_bpe_50k.json").decode()).pre_tokenizer
    for code in range(0x2030):
        text = f"a{chr(code)}1 !{chr(code)}!"
        if token_counts.PLAIN.fullmatch(text):
            spans = [span for _, span in cut.pre_tokenize_str(text)]
            assert [match.span() for match in token_counts.PRE_TOKENS.finditer(text)] == spans, hex(code)


def _jaccard_repeats(texts):
    """Lines with an earlier line of similarity 0.8, by comparing all pairs."""
    lines = [(at, place, set(line.encode().lower().split()))
             for at, text in enumerate(texts) for place, line in enumerate((text or "").split("\n"))]
    return {(at, place) for n, (at, place, words) in enumerate(lines) if words and any(
        other and 10 * len(words & other) >= 8 * len(words | other) for _, _, other in lines[:n])}


def test_operators_give_no_rows_for_an_empty_table(spark, model):
    none = _documents(spark, [""]).limit(0)
    definition = jobs.tokenizer_file("byte_bpe_50k.json").decode()
    for result in (jobs.encode_documents(none), line_dedup.drop_repeated_lines(none), line_dedup.repeated_lines(none),
                   simhash.near_duplicate_groups(none, 3, 2), simhash.drop_near_duplicates(none, 3, 2),
                   none.select(token_counts.token_count(definition, F.col("text")))):
        assert result.count() == 0


def test_repeated_lines_equal_all_pairs(spark):
    random_ = random.Random(3)
    base = [_words(random_, n) for n in (1, 4, 5, 9, 20, 60, 75, 90, 170)]
    texts = [None, "", "\n\n"]
    for _ in range(90):
        lines = []
        for line in random_.sample(base, 3):
            words = line.split()
            for _ in range(random_.randrange(4 + len(words) // 5)):
                words[random_.randrange(len(words))] = _words(random_, 1)
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    documents = _documents(spark, texts)
    want = _jaccard_repeats(texts)
    got = {(row["doc_id"], at) for row in line_dedup.repeated_lines(documents).collect() for at in row["repeated"]}
    assert got == want and want
    kept = {row["doc_id"]: row for row in line_dedup.drop_repeated_lines(documents).collect()}
    assert len(kept) == len(texts) and kept[0]["text"] is None and kept[3]["score"] == "extra"
    assert kept[9]["text"] == "\n".join(line for at, line in enumerate(texts[9].split("\n")) if (9, at) not in want)


def test_lines_around_one_rare_word_are_all_compared(spark):
    random_ = random.Random(8)
    texts = []
    for _ in range(150):
        words = random_.sample([f"common{n}" for n in range(14)], 9)
        texts.append("\n".join([" ".join(["rare", *words]), " ".join(sorted(words))]))
    got = {(row["doc_id"], at) for row in line_dedup.repeated_lines(_documents(spark, texts)).collect() for at in row["repeated"]}
    want = _jaccard_repeats(texts)
    assert got == want and 20 < len(want) < 290


@pytest.mark.parametrize("half", [0, 32])
def test_different_words_with_half_a_hash_in_common_are_no_repeat(spark, half):
    names = [f"w{n}" for n in range(400_000)]
    data = np.frombuffer(" ".join(names).encode(), np.uint8)
    halves = textbatch.word_hashes(data, np.array([0, len(data)]))[0] >> np.uint64(half) & np.uint64(0xFFFFFFFF)
    order = np.argsort(halves)
    at = np.flatnonzero(np.diff(halves[order]) == 0)[0]
    one, other = names[order[at]], names[order[at + 1]]
    texts = [one, other, f"a b c {one}", f"a b c {other}", f"{one} {other}", f"{other} {one}"]
    got = {(row["doc_id"], line) for row in line_dedup.repeated_lines(_documents(spark, texts)).collect()
           for line in row["repeated"]}
    assert got == _jaccard_repeats(texts) == {(5, 0)}


def test_simhash_groups_equal_all_pairs(spark):
    def plain(text, n=3):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[at:at + n]) for at in range(max(1, len(words) - n + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    random_ = random.Random(5)
    long = _words(random_, 300)
    texts = [None, "", "a b", "A  B", "x y z", *[long.replace(" ", "  ", at) + " end" * (at % 3) for at in range(6)],
             *[_words(random_, 30) for _ in range(20)]]
    prints = [plain(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 2) for a in range(len(texts))]
    documents = _documents(spark, texts)
    rows = simhash.near_duplicate_groups(documents, 3, 2).collect()
    assert {row["doc_id"]: (row["fingerprint"] % 2**64, row["component_id"]) for row in rows} == dict(
        enumerate(zip(prints, group)))
    left = simhash.drop_near_duplicates(documents.unionByName(documents), 3, 2)
    assert sorted(row["doc_id"] for row in left.collect()) == sorted(set(group))


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_fingerprint_links_join_all_near_values(spark, bits):
    random_ = random.Random(bits)
    values = {random_.getrandbits(63) for _ in range(5)}
    values |= {value ^ (1 << random_.randrange(63)) ^ (1 << random_.randrange(63)) for value in list(values) * 6}
    frame = spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    linked = {value: {value} for value in values}
    for a, b in simhash.fingerprint_links(frame, bits).collect():
        assert (a ^ b).bit_count() <= bits
        merged = linked[a] | linked[b]
        linked.update({value: merged for value in merged})
    for a in values:
        assert all(b in linked[a] for b in values if (a ^ b).bit_count() <= bits)


def test_benchmark_words_equal_a_plain_search(spark):
    random_ = random.Random(9)
    items = [(1, _words(random_, 30)), (2, "Short, item"), (3, None), (4, "?!"), (10, _words(random_, 13))]
    texts = [None, "", "a short ITEM here", items[0][1].upper() + " tail", f"{_words(random_, 50)} {items[4][1]} short-item",
             " ".join(items[0][1].split()[:12]), "short item " * 50]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")

    def plain(text):
        words, hit, found = decontamination.plain_words(text), set(), set()
        for item, passage in items:
            pattern = decontamination.plain_words(passage)
            for at in range(max(1, len(pattern) - 12) if pattern else 0):
                window = pattern[at:at + 13]
                for start in range(len(words) - len(window) + 1):
                    if words[start:start + len(window)] == window:
                        hit |= set(range(start, start + len(window)))
                        found.add(str(item))
        return len(words), len(hit), sorted(found)

    for size in (1, 60, 10_000):
        found = decontamination.benchmark_overlap(benchmark, F.col("text"), block_chars=size)
        rows = _documents(spark, texts).select("doc_id", found.alias("o")).select(
            "doc_id", "o.n_words", decontamination.hit_words(F.col("o")).alias("n"), "o.items").collect()
        assert {row[0]: tuple(row[1:]) for row in rows} == {at: plain(text) for at, text in enumerate(texts)}
    none = decontamination.benchmark_overlap(benchmark.limit(0), F.col("text"))
    assert not _documents(spark, texts).where(decontamination.is_contaminated(none)).count()


def _edits(term, word):
    """Levenshtein distance by the plain table."""
    row = list(range(len(word) + 1))
    for at, letter in enumerate(term, 1):
        before, row[0] = row[0], at
        for n, other in enumerate(word, 1):
            before, row[n] = row[n], min(row[n] + 1, row[n - 1] + 1, before + (letter != other))
    return row[-1]


def test_lexicon_weights_equal_plain_edit_distances():
    random_ = random.Random(4)

    def word(low, high):
        return "".join(random_.choice("abc") for _ in range(random_.randrange(low, high)))

    terms = [toxicity.Term(text, 1 + n / 7, n % 4 == 0) for n, text in enumerate({word(3, 12) for _ in range(25)})]
    automaton = toxicity.LexiconAutomaton(terms)
    found = 0
    for text in [word(0, 14) for _ in range(1500)] + [term.text for term in terms]:
        want = max([0.0, *(term.weight for term in terms if term.stem and text.startswith(term.text)),
                    *(term.weight / (1 + _edits(term.text, text)) for term in terms
                      if not term.stem and _edits(term.text, text) <= term.edits)])
        assert automaton.weight(text) == pytest.approx(want), text
        found += want > 0
    assert 100 < found < 1500


def test_machine_scores_equal_the_sum_over_all_pairs():
    random_ = np.random.default_rng(6)
    machine = quality.FactorisationMachine(0.2, random_.normal(0, 0.3, quality.FEATURES).astype(np.float32),
                                           random_.normal(0, 0.3, (quality.FEATURES, quality.FACTORS)).astype(np.float32))
    texts = ["", "One plain line, twice. One plain line, twice.", "3 x 3 = 9\n\n漢字", None]
    want, got = [], []
    for part in quality.text_features(pa.array(texts), pa.array([0, 45, None, -3])):
        got += machine.scores(part).tolist()
        for low, high in zip(part.starts, part.starts[1:]):
            ids, values = part.ids[low:high], part.values[low:high]
            pairs = sum(float(machine.factors[ids[a]] @ machine.factors[ids[b]]) * values[a] * values[b]
                        for a in range(len(ids)) for b in range(a))
            want.append(1 / (1 + np.exp(-(machine.bias + float(machine.weights[ids] @ values) + pairs))))
    assert len(got) == len(texts) and got == pytest.approx(want, abs=1e-5)


def test_lexicon_finds_misspellings_and_discounts_quotation():
    automaton = toxicity.LexiconAutomaton([toxicity.Term("blockhead", 4.0), toxicity.Term("fool", 3.0), toxicity.Term("dunder", 2.0, True)])
    assert automaton.weight("blockhead") == 4 and automaton.weight("blokhead") == 2 and automaton.weight("blocckhed") > 0
    assert automaton.weight("fool") == 3 and automaton.weight("fol") == 0 and automaton.weight("dunderhead") == 2
    assert automaton.weight("") == 0 and automaton.weight("block") == 0
    abuse, _ = toxicity.find_strength(automaton, "you are a blockhead")
    quoted, _ = toxicity.find_strength(automaton, 'the word "blockhead" is old')
    assert abuse > quoted > 0


@pytest.mark.parametrize("job, label", [(jobs.document_quality, "quality"), (jobs.document_toxicity, "toxic")])
def test_classifiers_hold_on_documents_they_never_saw(spark, job, label):
    source = data_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(source, "labels.parquet"))
    rows = job(spark, source).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    outcomes = Counter(map(tuple, rows))
    right = outcomes[0, 0] + outcomes[1, 1]
    assert right / len(rows) > 0.95 and outcomes[1, 1] > 0.8 * (outcomes[1, 1] + outcomes[0, 1])


def test_classifiers_without_labels_or_documents(spark):
    documents = _documents(spark, ODD_TEXTS)
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    machine, model = quality.train_quality(documents, none), toxicity.train_toxicity(documents, none)
    scores = documents.select(quality.quality_score(machine, F.col("text"), F.col("n_chars")),
                              toxicity.toxicity_score(model, F.col("text"))).collect()
    assert all(abs(value - 0.5) < 1e-6 for row in scores for value in row)
    assert documents.limit(0).select(quality.quality_score(machine, F.col("text"), F.col("n_chars"))).count() == 0


def test_encoded_columns_decode_to_the_text(spark, model):
    rows = [(1, "Plain words, twice. Plain words, twice."), (2, ""), (3, None), (None, "a ▁ b\n\n  c"), (5, "長い" * 3000)]
    encoded = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn(
        "encoded", pieces.encoder(model, 0.3, 1)(F.col("text"), F.col("doc_id")))
    for row in encoded.withColumn("decoded", pieces.decoder(model)(F.col("encoded.ids"))).collect():
        assert row["decoded"] == row["text"] and row["encoded"]["lossless"]
        assert (row["encoded"]["ids"] is None) == (row["text"] is None)
