"""Repeated lines against a plain version; the texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from orderlens.llm import queries, repeated_lines

BLANK = " \t\n\v\f\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(docs, min_docs=3, min_chars=20):
    key = lambda line: line.strip(BLANK).translate(LOWER)
    holders = {}
    for at, (doc, text) in enumerate(docs):
        for found in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(found, []).append((doc is not None, doc or 0))
    rows = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or len(holders[key(line)]) < min_docs
                or max(holders[key(line)]) == (doc is not None, doc or 0)]
        rows.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return rows


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(8)
    shared = [f"Line {i} that documents share É" for i in range(40)] + ["é" * 19, "é" * 20, "x" * 19, " " + "Y" * 20 + "\r"]
    shared += ["y" * 20, "inner  blanks stay as they are", "inner\tblanks stay as they are", "\x1c not a blank at all \x1c"]
    found = [(i, "\n".join(draw.choices(shared, k=draw.randint(0, 12)) + [f"only document {i} has this line"]))
             for i in range(-5, 60)]
    found += [(100, None), (101, ""), (102, "\n\n"), (103, shared[0] * 3000), (None, shared[0]), (None, shared[1] + "\n")]
    return found + [found[7], (59, shared[2])]


@pytest.mark.parametrize("most_common", [1, 30, 100_000])
def test_lines_equal_brute_force(spark, docs, most_common):
    table = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, lost string, shard int")
    got = repeated_lines.drop_repeated_lines(table.repartition(5), most_common=most_common).collect()
    order = lambda r: tuple(str(v) for v in r)
    want = expected(docs)
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)
    assert sum(r[2] for r in want) > 200


def test_no_shared_lines_and_no_rows(spark):
    schema = "doc_id int, text string"
    one = repeated_lines.drop_repeated_lines(spark.createDataFrame([(1, "a line of twenty characters or more")] * 2, schema))
    assert [tuple(r) for r in one.collect()] == [(1, 1, 0, "a line of twenty characters or more")] * 2
    assert repeated_lines.drop_repeated_lines(spark.createDataFrame([], schema)).collect() == []


def test_index_finds_its_lines_only():
    draw = np.random.default_rng(1)
    hashes = draw.integers(0, 1 << 63, (50_000, 2)).astype(np.uint64)
    hashes[1, 0] = hashes[0, 0]  # half a hash in common
    number = np.arange(40_000)
    shard = repeated_lines.LineShard.build(hashes[:40_000], number, number * 2)
    places = shard.find(hashes)
    assert sorted(places[:40_000]) == list(number) and (places[40_000:] == -1).all()
    assert (shard.docs[places[:40_000]] == number).all() and (shard.last[places[:40_000]] == number * 2).all()


def test_query_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    want = [(d, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, n, gone, kept in expected(docs)]
    assert [tuple(r) for r in queries.unrepeated_lines(spark, small_dir).orderBy("doc_id").collect()] == want
    assert any(r[2] for r in want)
