"""Repeated ids, empty tables and extra columns named like those that operators add.

All texts here are made up for the tests, secrets included.
"""

from __future__ import annotations

import random

import pytest

from adpulse.llm import decontaminate, near_duplicates
from adpulse.llm.language import fit_languages, identify_languages, keep_identified
from adpulse.llm.personal_data import _candidates, find_personal_data, mask_personal_data
from adpulse.llm.repeats import repeated_passages
from adpulse.llm.toxicity import fit_grammar, labelled_sample, score_toxicity
from tests.llm.test_comparisons import grouped, prose, with_new_words


def test_repeats_of_one_doc_id_with_different_texts(spark):
    shared = prose(1, 80)
    rows = [(1, prose(2, 40)), (1, f"{prose(3, 200)} {shared}"), (2, f"{shared} {prose(4, 30)}"), (3, shared), (3, shared), (4, prose(5, 90))]
    for order in (rows, rows[::-1]):
        found = repeated_passages(spark, spark.createDataFrame(order, "doc_id bigint, text string")).collect()
        assert {r.doc_id: [tuple(p) for p in r.passages] for r in found} == {1: [(200, 280)], 2: [(0, 80)], 3: [(0, 80)]}


def test_without_labelled_texts_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id bigint, text string, lang string")
    for table in (docs, docs.limit(0)):
        model = fit_languages(table)
        assert {(r.lang_pred, r.score) for r in identify_languages(docs, model).collect()} == {("und", 0.0)}
        assert keep_identified(table, model).count() == 0


def test_columns_named_like_results_are_kept(spark):
    columns = "doc_id bigint, text string, lang string, score int, lang_pred string, found int, d int, k int, doc int, _doc int, key int, spans int"
    text = "write to ann.lee@mail.example.com or set token = \"9f86d081884c7d659a2feaa0c55ad015\" today"
    docs = spark.createDataFrame([(1, text, "en", 7, "own", 3, 4, 5, 6, 7, 8, 9)], columns)
    kept = keep_identified(docs, fit_languages(docs))
    assert [tuple(r) for r in kept.collect()] == [tuple(docs.first())]
    masked = mask_personal_data(spark, docs).first()
    assert masked.text == "write to <EMAIL> or set token = \"<SECRET>\" today" and tuple(masked)[2:] == tuple(docs.first())[2:]


def test_contexts_of_seeds_find_numbers_without_a_pattern(spark):
    r = random.Random(3)
    digits = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    rows = [(i, f"{prose(i, 5)} call me +49 {digits(9)} soon") for i in range(12)] + [
        (20, f"{prose(20, 5)} call me 030 555 1234 soon"), (21, f"{prose(21, 5)} room 4711 is free")]
    found = {r.doc_id: r for r in find_personal_data(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [rows[12][1][s.start:s.end] for s in found[20].found] == ["030 555 1234"] and not found[21].found


def test_candidates_of_a_long_log_are_found_in_one_pass():
    text = "\n".join(f"10.0.0.{i % 250} took {1000 + i} ms" for i in range(60_000))
    spans = [("ip", m, m + 6) for m in range(0, len(text), 25)]
    assert len(_candidates(text, spans)) > 20_000
    assert _candidates("x" * 200_000 + "12345", []) == [(0, 200_005)]


def test_leaks_are_the_same_in_one_block_and_in_several(spark, monkeypatch):
    items = spark.createDataFrame([(k, prose(50 + k, 30)) for k in range(6)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, f"{prose(1, 50)} {prose(52, 30)} {prose(55, 30)}"), (1, f"{prose(1, 50)} {prose(52, 30)} {prose(55, 30)}"),
                                  (2, prose(53, 30)), (3, prose(3, 99))], "doc_id bigint, text string")
    want = [(1, [2, 5]), (2, [3])]
    for size in (2_000_000, 40):
        monkeypatch.setattr(decontaminate, "BLOCK_SHINGLES", size)
        assert sorted(map(tuple, decontaminate.contaminated(spark, docs, items).collect())) == want


@pytest.mark.parametrize("block", [500, 6])
def test_families_in_blocks_lose_no_link(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    base = prose(9, 150)
    rows = [(k, with_new_words(base, random.Random(k).sample(range(150), 2 + k % 7))) for k in range(60)]
    found = near_duplicates.near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), 4, 80).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == grouped(rows, 4, 80)


def test_toxicity_of_an_empty_table_and_of_few_labels(spark):
    docs = spark.createDataFrame([(1, "you are a blorp"), (1, "you are a blorp"), (None, None), (3, "fine weather")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (9, 1), (3, None)], "doc_id bigint, toxic int")
    sample = labelled_sample(spark, docs, labels)
    assert sorted({tuple(r) for r in sample.collect()}) == [("fine weather", 0), ("you are a blorp", 1)]
    assert score_toxicity(docs, fit_grammar(sample)).count() == 4
    nothing = labelled_sample(spark, docs.limit(0), labels)
    assert not nothing.count() and not score_toxicity(docs.limit(0), fit_grammar(nothing)).count()
