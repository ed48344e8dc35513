"""The corpus pipeline from end to end, on small tables made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in ("ba", "ce", "di", "fo") for b in ("lan", "mer", "nis", "por", "tul") for c in "aeiou"]


def _prose(random_, n):
    return " ".join(random_.choice(WORDS) for _ in range(n))


def _write(spark, folder, documents, labels, benchmark):
    for name, rows, schema in (("documents", documents, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
                               ("labels", labels, "doc_id bigint, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id string, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_removes_what_it_should_and_nothing_else(spark, scratch):
    random_ = random.Random(1)
    passage, shared = _prose(random_, 40), _prose(random_, 25)
    good = {n: "\n".join(_prose(random_, 30) for _ in range(3)) for n in range(100)}
    junk = {n: " ".join("$$$ WIN 777 ###" for _ in range(20 + n % 9)) for n in range(100, 160)}
    cases = {200: good[1], 201: f"{_prose(random_, 60)}\n{shared}", 202: f"{_prose(random_, 60)}\n{shared}",
             203: f"{_prose(random_, 50)} {passage}", 204: _prose(random_, 80)}
    texts = good | junk | cases
    _write(spark, scratch, [(n, text, None, None, len(text)) for n, text in texts.items()],
           [(n, int(n < 100), 0) for n in good | junk], [("item", passage), ("none", None)])
    encoded = corpus_pipeline.run(spark, scratch).collect()
    kept = {row["doc_id"] for row in encoded}
    assert kept & set(junk) == set() and 203 not in kept
    assert {201, 202, 204} <= kept and len(kept & set(good)) == len(good)
    assert all(row["lossless"] for row in encoded) and len(kept) == len(encoded)
    pieces = {row["doc_id"]: row["n_pieces"] for row in encoded}
    assert pieces[202] < pieces[201]  # the line that both share stays in the first alone


@pytest.mark.parametrize("documents", [[], [(None, None, None, None, None), (1, "", None, None, 0), (1, "", None, None, 0)]])
def test_odd_and_empty_tables_pass_through(spark, scratch, documents):
    _write(spark, scratch, documents, [], [])
    assert corpus_pipeline.run(spark, scratch).count() <= len(documents)
