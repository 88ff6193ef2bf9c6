"""Operators on documents against brute force over small texts made up for these tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import (language_id, quality, repeat_removal, secret_scan, shingle_join, source_mixing,
                           spot_signatures)

SCHEMA = "doc_id long, text string, lang string, source string, row string, size int"


def words(draw: random.Random, count: int) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 5))) for _ in range(count))


def table(spark, texts):
    """Documents with extra columns whose names operators use themselves."""
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "r", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    base = [words(draw, n) for n in (1, 2, 3, 9, 10, 11, 40, 80, 120, 300)]
    found = [None, "", "  \t\n", "!!! ???", "\U0001f600 é", *base, *base[:4]]
    for text in base[4:]:
        own = text.split(" ")
        for edits in (1, 2, 4, 8):
            copy = list(own)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = "edited"
            found.append(" ".join(copy))
    shared = words(draw, 30)
    return found + [words(draw, 20) + shared + words(draw, 15) for _ in range(6)] + ["ab" * 90, "x" + "ab" * 70]


def shingles(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    if len(found) < size:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)}


@pytest.mark.parametrize("percent, size", [(90, 3), (80, 5), (60, 2)])
def test_shingle_components_equal_brute_force(spark, texts, percent, size):
    sets = [shingles(t, size) for t in texts]
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in shingle_join.shingle_components(table(spark, texts), percent, size).collect()}
    assert got == {i: (len(s), low[i]) for i, s in enumerate(sets)}
    kept = shingle_join.drop_near_duplicates(table(spark, texts), percent, size)
    assert kept.columns == ["doc_id", "text", "lang", "source", "row", "size"]
    assert {r.doc_id for r in kept.collect()} == {i for i in range(len(texts)) if low[i] == i}


def test_near_duplicates_without_ids(spark):
    draw = random.Random(7)
    a, b, c = (words(draw, 200) for _ in range(3))
    rows = [(5, a), (None, a + " more"), (None, b), (None, b + " more"), (None, c), (None, c), (None, None), (None, "!")]
    kept = shingle_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 80, 5).collect()
    found = [(r.doc_id, r.text) for r in kept]
    assert len(found) == 5 and {(5, a), (None, c), (None, None), (None, "!")} < set(found)
    assert sum((r.text or "").startswith(b) for r in kept) == 1


def test_removed_repeats_equal_brute_force(spark, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        hit = [False] * len(raw)
        own = [raw[p:p + 50] for p in range(len(raw) - 49)]
        for p, part in enumerate(own):
            if part in seen:
                hit[p:p + 50] = [True] * 50
        seen.update(own)
        runs = sum(h and not before for h, before in zip(hit, [False, *hit]))
        want[i] = (len(raw), sum(hit), runs, bytes(b for b, h in zip(raw, hit) if not h))
    rows = repeat_removal.remove_repeats(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == want
    assert sum(w[1] for w in want.values()) > 500


def test_maximal_repeats_list_all_occurrences():
    found = {size: list(zip(texts.tolist(), places.tolist())) for size, texts, places in
             repeat_removal.repeat_intervals([b"xabcdey", b"zabcdew", b"qabcq"], 3)}
    assert sorted(found) == [3, 5]
    assert sorted(found[5]) == [(0, 1), (1, 1)]
    assert sorted(found[3]) == [(0, 1), (1, 1), (2, 1)]


def test_secrets_and_redaction(spark):
    # Credentials made up for this test; the random ones come from a seeded generator.
    draw = random.Random(1)
    noise = "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=44))
    rows = [None, "", "é\U0001f600 Password: 'abc.def1' end", "token=ab then secret=abcdefg", "AKIA" + "B7" * 8 + " x",
            "id " + "0123456789abcdef" * 2, f"see {noise} here", "thisisaverylongwordwithoutanyspaces " * 3,
            "token=token:abcdefgh"]
    docs = table(spark, rows)
    found = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert found == {0: [], 1: [], 2: [("assign", 3, 22)], 3: [("assign", 14, 28)], 4: [("access", 0, 20)],
                     5: [("hex", 3, 35)], 6: [("random", 4, 48)], 7: [], 8: []}
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[0] is None and clean[2] == "é\U0001f600 [removed]' end" and clean[6] == "see [removed] here"
    assert clean[7] == rows[7]


@pytest.mark.parametrize("alphabet", ["abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
                                      "abcdefghijklmnopqrstuvwxyz234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"])
def test_random_keys_of_one_case(spark, alphabet):
    # Keys made up for this test by a seeded generator, and ordinary tokens of the same length.
    draw = random.Random(6)
    keys = ["".join(draw.choices(alphabet, k=n)) for n in (32, 48, 64) for _ in range(100)]
    plain = ["annualreportofthenorthernbranch2024", "geschwindigkeitsbegrenzungen12und13", "invoicenumber202401310000123456789"]
    plain = [t.upper() if alphabet[0] == "A" else t for t in plain]
    rows = secret_scan.find_secrets(table(spark, [f"see {t} here" for t in keys + plain])).collect()
    found = {r.doc_id for r in rows if [(s.kind, s.start) for s in r.spans] == [("random", 4)]}
    assert all(len(found & set(range(low, low + 100))) >= 95 for low in (0, 100, 200))
    assert not found & set(range(300, 303))


def test_mix_reaches_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(0, 60) if i else None, ["a", "b", "c", None][i * i % 4 if i % 7 else 3])
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.mix_sources(docs)
    sums = mixed.groupBy("row.source").agg(F.max("target").alias("target"), F.max("source_size").alias("size"),
                                           F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                           F.max("copies").alias("most")).collect()
    total = sum(r["size"] for r in sums)
    assert abs(sum(r.target for r in sums) - total) < 1e-6 * total
    assert all(abs(r.taken - r.target) <= 200 and r.most <= 3 and r.target <= 3 * r["size"] + 1e-6 for r in sums)
    again = source_mixing.mix_sources(docs.repartition(5))
    assert mixed.select("row.doc_id", "copies").exceptAll(again.select("row.doc_id", "copies")).isEmpty()
    assert source_mixing.repeat_rows(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_fingerprints(spark):
    text = "The river is wide and the old boat of my uncle was on the other side in winter."
    rows = [text, text, text.replace("winter", "summer"), None, "", "???", "Ganz andere Worte stehen hier"]
    prints = table(spark, rows).select("doc_id", spot_signatures.signatures(F.col("text")).alias("s"))
    other = prints.select(F.col("doc_id").alias("b"), F.col("s").alias("t"))
    near = {(r.doc_id, r.b): r.near for r in prints.crossJoin(other).select(
        "doc_id", "b", spot_signatures.likeness(F.col("s"), F.col("t")).alias("near")).collect()}
    assert near[0, 1] == near[3, 4] == 1 and 0.5 < near[0, 2] < 1 and near[0, 6] == near[0, 3] == near[0, 5] == 0


@pytest.mark.parametrize("letters, gap", [("bcdfghjkm", " "), ("бвгджзик", " "), ("山水火木金土日月", "，"), ("0123456789", " | ")])
def test_fingerprints_cover_texts_without_common_words(spark, letters, gap):
    draw = random.Random(9)
    text = lambda count: gap.join("".join(draw.choices(letters, k=6)) for _ in range(count))
    start, rest = text(2), text(300)
    rows = [start + gap + rest, start + gap + rest[:len(rest) * 3 // 4] + gap + text(75), start + gap + text(300)]
    a, b, c = (spot_signatures.signatures(F.lit(t)) for t in rows)
    edited, other = spark.range(1).select(spot_signatures.likeness(a, b), spot_signatures.likeness(a, c)).first()
    assert 0.5 < edited < 0.7 and other < 0.05


def test_languages_and_quality_on_unseen_texts(spark):
    draw = random.Random(4)
    text = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(30))
    rows = [(i, text("abcdefg" if i % 2 else "mnopqrs"), "one" if i % 2 else "two") for i in range(160)]
    docs = spark.createDataFrame(rows + [(900, None, "one"), (901, "12 !", "two"), (902, text("abcdefg"), None)],
                                 "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs.where("doc_id < 100 OR doc_id >= 900"))
    got = {r.row.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(docs, model).collect()}
    assert all(got[i][0] == lang for i, _, lang in rows) and got[902][0] == "one"
    assert got[900] == got[901] == ("und", 0.0)
    blank = language_id.fit_language_model(docs.where("false"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, blank).collect()} == {"und"}

    shout = docs.select("doc_id", F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text")).alias("text"))
    labels = docs.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in quality.score_quality(shout, quality.fit_quality_model(shout, labels)).collect()}
    assert len(scores) == docs.count()
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(100, 160))


def test_long_texts_have_passages_of_the_same_size(monkeypatch):
    draw = random.Random(8)
    text = "".join("".join(draw.choices("abcdefghij", k=5)) + " " for _ in range(20_000))  # 200 passages of 100 words
    column = pa.array([text, None, text[:6000], text[:60_000]])
    (_, _, count, inputs), = quality.passages(column)
    assert count.tolist() == [200, 1, 10, 100]
    assert (inputs[:10] == inputs[201:211]).all()
    model = quality.train([(inputs[:3], 1), (inputs[200:201], 0)])
    whole = model.scores(column)
    monkeypatch.setattr(quality, "RUN_BYTES", 7000)
    assert len(list(quality.passages(column))) > 20
    assert abs(model.scores(column) - whole).max() < 1e-6


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("false")
    assert shingle_join.shingle_components(none).isEmpty()
    assert repeat_removal.remove_repeats(none).isEmpty()
    assert secret_scan.find_secrets(none).isEmpty()
    assert source_mixing.mix_sources(none).isEmpty()


@pytest.mark.parametrize("least", [0.8, 0.5])
def test_similar_documents_equal_brute_force(spark, texts, least):
    docs = table(spark, texts + texts[8:10]).withColumn("doc_id", F.when(F.col("doc_id") != 6, F.col("doc_id")))
    sets = {r.doc_id: frozenset(r.s) for r in docs.select("doc_id", spot_signatures.signatures(F.col("text")).alias("s"))
            .where("doc_id is not null").collect() if r.s}
    first = {}
    for doc in sorted(sets):
        first.setdefault(sets[doc], doc)
    members, pairs = spot_signatures.similar_documents(docs, least)
    assert {(r.doc_id, r.class_id) for r in members.collect()} == {(d, first[s]) for d, s in sets.items()}
    want = {frozenset((a, b)): len(s & t) / len(s | t) for s, a in first.items() for t, b in first.items()
            if a < b and len(s & t) >= least * len(s | t)}
    found = pairs.collect()
    assert {frozenset((r.first, r.second)): r.likeness for r in found} == pytest.approx(want)
    assert len(found) == len(want) > 10
