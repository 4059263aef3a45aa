"""Operators for text collections against plain versions of what they compute.

All texts here are made up for the tests, personal data and insults included.
"""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adpulse.llm import pieces, token_files
from adpulse.llm.decontaminate import contaminated
from adpulse.llm.host_quality import host_rules
from adpulse.llm.language import fit_languages, identify_languages
from adpulse.llm.near_duplicates import _families, near_duplicates, sketches
from adpulse.llm.personal_data import find_personal_data, fixed_spans, mask_personal_data
from adpulse.llm.repeats import LEFT, RIGHT, _extend, _extend_range, repeated_passages
from adpulse.llm.shards import shard
from adpulse.llm.toxicity import (AIMED, CLAUSE, HITS, NEGATED, NEGATION, NEGATION_REACH, PLAIN, REPORT, REPORTED, TARGET, fit_grammar,
                                  score_toxicity)
from adpulse.operators.graph import components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, part int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "ve") for b in ("n", "rd", "st", "lla", "mp", "x", "q", "gh")]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(n))


def changed(text: str, at: list[int]) -> str:
    words = text.split()
    for k in at:
        words[k] = f"new{k}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1, 300)
    return {
        1: base, 2: base, 3: changed(base, [40, 200]), 4: changed(base, list(range(0, 300, 9))), 5: None, 6: "", 7: " \n\t",
        8: "one two", 9: "one two", 10: prose(2, 120) + " " + " ".join(base.split()[50:120]), 11: prose(3, 3000),
        12: "mail ann.lee@mail.example.com now", 13: "x" * 20_000, 14: "🙂 é ñ \x00 �", 15: prose(4, 60),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    # ``part`` is a column that operators use themselves.
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, None if i == 8 else f"s{i % 3}", len(t or ""), i)
                                  for i, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_match_all_pairs(spark, docs, texts, empty):
    sets = {i: shingles(t, 4) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = min(group[a], group[b])
    rows = {r.doc_id: r for r in near_duplicates(spark, docs, 4, 80).collect()}
    assert {i: r.component_id for i, r in rows.items()} == group
    assert {i: r.n_shingles for i, r in rows.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())
    assert near_duplicates(spark, empty).count() == 0


def test_large_family_is_linked_across_blocks(spark):
    base = prose(9, 400)
    copies = [(i, changed(base, random.Random(i).sample(range(400), 3))) for i in range(450)]
    found = near_duplicates(spark, spark.createDataFrame(copies, "doc_id bigint, text string"))
    assert found.select("component_id").distinct().collect() == [(0,)]


def test_alike_documents_meet_whatever_leads_their_band(spark):
    rows = [(0, prose(500, 300))]
    for k in range(12):
        base = prose(600 + k, 300)
        rows += [(10 * k + j + 1, changed(base, random.Random(j).sample(range(300), 2 * j))) for j in range(9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    one_band = sketches(docs, 5).withColumn("bands", F.array(F.lit(1).cast("bigint")))
    families = {}
    for r in _families(spark, one_band, 80).collect():
        families.setdefault(r.family, {r.family}).add(r.doc_id)
    sets = {i: shingles(t, 5) for i, t in rows}
    alike = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(alike) > 20
    assert all(any({a, b} <= f for f in families.values()) for a, b in alike)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    found = dict(components(spark, spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_contained_items_match_sets(spark, docs, texts, empty):
    words = texts[11].split()
    items = {1: " ".join(words[500:540]), 2: changed(" ".join(words[900:960]), [3]), 3: prose(77, 30), 4: "too short", 5: None,
             6: "; ".join(words[20:70]).upper()}
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    assert {r.doc_id: r.item_ids for r in contaminated(spark, docs, table).collect()} == {11: [1, 2, 6]}
    assert contaminated(spark, empty, table).count() == contaminated(spark, docs, table.limit(0)).count() == 0


def test_repeated_passages_are_found_whole(spark, docs, texts, empty):
    found = {r.doc_id: r.passages for r in repeated_passages(spark, docs).collect()}
    assert set(found) == {1, 2, 3, 10}
    assert [(p.start, p.end) for p in found[10]] == [(120, 190)]
    assert [(p.start, p.end) for p in found[1]] == [(0, 300)]
    assert repeated_passages(spark, empty).count() == 0


def test_repeats_within_a_document_hide_and_make_no_shared_passage(spark):
    passage, alone = prose(21, 80), prose(22, 80)
    rows = [(1, " ".join([prose(23, 9), *[passage] * 40])), (2, f"{passage} {prose(24, 30)}"), (3, f"{alone} {alone} {alone}")]
    found = {r.doc_id: r.passages for r in repeated_passages(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert set(found) == {1, 2}
    assert [(p.start, p.end) for p in found[2]] == [(0, 80)] and [(p.start, p.end) for p in found[1]] == [(9, 3209)]


def test_neighbours_meet_under_a_frequent_beginning(spark):
    """Pairs of documents go on alike after a notice that all documents hold."""
    notice = prose(31, 45)
    rows = [(i, f"{prose(5000 + i, 12)} {notice} {prose(9000 + i % 1500, 5)} {prose(20000 + i, 12)}") for i in range(3000)]
    merged = "spark.sql.adaptive.coalescePartitions.enabled"  # else one task would sort so small a table
    spark.conf.set(merged, "false")
    try:
        found = {r.doc_id: r.passages for r in repeated_passages(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    finally:
        spark.conf.unset(merged)
    assert len(found) == 3000
    assert all([(p.start, p.end) for p in ps] == [(12, 62)] for ps in found.values())


def test_ranges_find_what_one_sort_finds():
    r, order = random.Random(8), ("head", "suffix", "before", "doc_id", "at")
    words = lambda n, alike: np.array([1] * alike + [r.randint(2, 9) for _ in range(n - alike)], ">u2")
    rows = sorted(({"doc_id": r.randint(1, 6), "head": r.randint(1, 3), "at": 100 * i, "before": words(LEFT, r.randint(0, LEFT))[::-1].tobytes(),
                    "suffix": words(RIGHT, r.randint(26, RIGHT)).tobytes()} for i in range(200)), key=lambda x: [x[c] for c in order])
    schema = pa.schema([("doc_id", pa.int64()), ("head", pa.int64()), ("at", pa.int32()), ("before", pa.binary()), ("suffix", pa.binary())])
    batches = lambda part: [pa.RecordBatch.from_pylist(part[i:i + 3], schema) for i in range(0, len(part), 3)]
    spans = lambda found: {(x["doc_id"], x["start"], x["end"]) for b in found for x in b.to_pylist()}
    whole = spans(_extend(batches(rows)))
    assert len(whole) > 50
    for _ in range(30):
        cuts = sorted({0, len(rows), *(r.randrange(len(rows)) for _ in range(40))})
        out = [x for a, b in zip(cuts, cuts[1:]) for found in _extend_range(batches(rows[a:b])) for x in found.to_pylist()]
        ends = sorted(({c: x[c] for c in schema.names} for x in out if x["head"] is not None), key=lambda x: [x[c] for c in order])
        assert whole <= {(x["doc_id"], x["start"], x["end"]) for x in out if x["head"] is None} | spans(_extend(batches(ends)))


def test_host_measures_and_verdicts(spark, docs, texts, empty):
    rows = {r.doc_id: r for r in host_rules(spark, docs).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert rows[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    bad = spark.createDataFrame([(i, "Short.", "bad") for i in range(60)] + [(100, prose(5, 90), "bad")]
                                + [(200 + i, prose(i, 90), "good") for i in range(60)], "doc_id bigint, text string, source string")
    assert {r.host for r in host_rules(spark, bad).where("kept").collect()} == {"good"}
    assert host_rules(spark, empty).count() == 0


def test_duplicate_lines_and_symbols(spark):
    row = host_rules(spark, spark.createDataFrame([(1, "a |b\n\na |b\n \nA |b\na |b #", "s")], "doc_id bigint, text string, source string")).first()
    assert (row.n_dup_lines, row.n_symbols) == (1, 5)


def test_pieces_equal_the_library(spark, docs, texts, empty):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    r = random.Random(5)
    parts = [" ", "  ", "\n", "a", "ab", "the ", "é", "🙂", "▁", "12", "　", "aaaa", "==", "\x00", "<0x0A>", "<s>", "²."]
    odd = ["".join(r.choice(parts) for _ in range(r.randint(0, 25))) for _ in range(3000)] + ["=" * 3001, "ab" * 2000]
    model = pieces.PieceModel(pieces.read_model(path, ""))
    ids = pieces.PieceEncoder(model).encode(odd)
    assert [x.tolist() for x in ids] == library.encode(odd)
    assert [model.decode(x) for x in ids] == [library.decode(x.tolist()) for x in ids]
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, path), path).collect()
    assert {r.doc_id: (r.ids, r.text) for r in rows} == {i: (library.encode(t or ""), t or "") for i, t in texts.items()}
    assert pieces.encode_pieces(empty, path).count() == 0


def test_token_files_read_back_what_was_written(spark, docs, texts, empty, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    token_files.write_token_files(spark, token_files.encode_ids(docs), f"{tmp_path}/a")
    start = 0
    for row in token_files.read_token_files(spark, f"{tmp_path}/a").orderBy("doc_id").collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, np.uint32).tolist()) == (start, len(want), want)
        start += len(want)
    token_files.write_token_files(spark, token_files.encode_ids(empty), f"{tmp_path}/b")
    assert token_files.read_token_files(spark, f"{tmp_path}/b").count() == 0


def test_names_of_added_tokens_get_their_ids(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x  <|endoftext|>\n y", "<|endoftext| >", "<<|endoftext|>>"]
    table = spark.createDataFrame(list(enumerate(odd)), "doc_id bigint, text string")
    for row in token_files.encode_ids(table).collect():
        want = library.encode(odd[row.doc_id], add_special_tokens=False).ids + [0]
        assert np.frombuffer(row.ids, np.uint32).tolist() == want


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**k for k in range(30)])
    lengths = token_files.code_lengths(counts, 8)
    assert lengths.max() == 8 and sum(2.0**-x for x in lengths) == 1
    assert token_files.code_lengths(np.array([5, 1, 1, 2])).tolist() == [1, 3, 3, 2]


def test_personal_data(spark, docs, texts, empty):
    text = "a@b.c.@d.e 4111 1111 1111 1111, 1.2.3.4.5.6.7.8 256.1.1.1 +1 (555) 010-9999; 12@"
    assert [(k, text[s:e]) for k, s, e in fixed_spans(text)] == [
        ("email", "a@b.c"), ("email", ".@d.e"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999")]
    assert fixed_spans("1" * 50_000) == fixed_spans("@" * 50_000) == []
    # Phone numbers after "ring desk" teach the context that then marks an extension.
    told = [(i, f"please ring desk +49 30 55500{i} today {prose(i, 5)}") for i in range(12)] + [(50, "please ring desk x-44107 today")]
    table = spark.createDataFrame(told, "doc_id bigint, text string")
    found = {r.doc_id: r.found for r in find_personal_data(spark, table).collect()}
    assert [(s.kind, s.start, s.end) for s in found[50]] == [("phone", 17, 24)] and not found[3]
    assert mask_personal_data(spark, table).where("doc_id = 50").first().text == "please ring desk <PHONE> today"
    masked = {r.doc_id: r for r in mask_personal_data(spark, docs).collect()}
    assert masked[12].text == "mail <EMAIL> now" and masked[12].n_chars == 16
    assert all(masked[i].text == t for i, t in texts.items() if i != 12)
    assert find_personal_data(spark, empty).count() == mask_personal_data(spark, empty).count() == 0


def test_languages_of_held_out_texts(spark, docs):
    endings = {"aa": "ung", "bb": "tion", "cc": "mente"}
    rows = [(i, " ".join(w + endings[lang] for w in prose(i, 40).split()), lang) for i in range(60) for lang in endings]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_languages(table.where("doc_id % 5 <> 0"))
    held = identify_languages(table.where("doc_id % 5 = 0"), model)
    assert held.where("lang <> lang_pred").count() == 0
    odd = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {5, 6, 7}
    assert all(0 <= r.score <= 1 for r in odd.values())


def test_clause_grammar_equals_a_plain_reading_of_every_short_clause():
    def read(clause):
        for i, word in enumerate(clause):
            if word in HITS:
                mark = (NEGATED if NEGATION in clause[max(0, i - NEGATION_REACH):i] else REPORTED if REPORT in clause[:i]
                        else AIMED if TARGET in clause else PLAIN)
                yield word + mark
            else:
                yield word

    for length in range(7):
        for clause in itertools.product(range(7), repeat=length):
            assert CLAUSE.write(clause) == list(read(clause))


def test_learned_insults_find_held_out_texts(spark, docs):
    rows = [(i, prose(i, 60) + (f" you grubble{WORDS[i % 50]} " if i % 4 == 0 else " ") + prose(i + 999, 30), int(i % 4 == 0))
            for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    grammar = fit_grammar(table.where("doc_id % 3 <> 1"))
    scored = score_toxicity(table, grammar).join(table, "doc_id").where("doc_id % 3 = 1")
    assert scored.where((F.col("score") >= 0.7) != (F.col("toxic") == 1)).count() == 0
    assert score_toxicity(docs, grammar).where("score between 0 and 1").count() == docs.count()
    assert fit_grammar(table.limit(0)).insults == {}


def test_copies_leave_other_texts_to_learn_from(spark):
    """Most toxic rows, and most rows of a language, are copies of one text."""
    toxic = [(f"you {prose(i, 1)} grubble {prose(i, 30)}", 1, "aa") for i in range(60)] + [("you snark " + prose(900, 30), 1, "aa")] * 6000
    table = spark.createDataFrame(toxic + [(prose(1000 + i, 30), 0, "bb") for i in range(200)], "text string, toxic int, lang string")
    assert "grubble" in fit_grammar(table, 60).insults
    assert "grubble" in fit_languages(table, 60).words


def test_shards_balance_bytes_and_keep_groups(spark, docs, empty):
    rows = [(i, prose(i % 900, 20 + i % 50)) for i in range(3000)] + [(9000 + i, "same text " * 12) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = shard(spark, table, 6).join(table, "doc_id").toPandas()
    sums = found.groupby("shard")["size"].sum()
    assert len(found) == 4500 and sums.max() <= 1.02 * sums.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard")["slot"])
    alone = found[found["doc_id"] < 9000].groupby("text")["shard"].nunique()
    assert alone.max() == 1
    assert shard(spark, docs).count() == docs.count() and shard(spark, empty).count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rows = [(i, prose(i, 150), "en", "s", 0) for i in range(40)]
    rows += [(50, rows[3][1], "en", "s", 0), (51, changed(rows[4][1], [70]), "en", "s", 0), (52, "12 34", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(rows[9][1].split()[20:60]))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in kept} == set(range(40)) - {9}
    assert all(len(r.ids) == r.n_tokens > 0 for r in kept)
