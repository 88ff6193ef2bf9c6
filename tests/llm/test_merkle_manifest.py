"""Hash trees against a plain version that builds every tree in memory."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from orderlens.llm import merkle_manifest, queries


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(level):
    """All levels of a tree, leaves first."""
    found = [level]
    while len(level) > 1:
        level = [digest(level[i:i + 8]) for i in range(0, len(level), 8)]
        found.append(level)
    return found


def beside(levels, at):
    """For each level, the siblings to the left and to the right of the node over leaf `at`."""
    for level in levels[:-1]:
        low = at - at % 8
        yield level[low:at], level[at + 1:low + 8]
        at //= 8


def expected(rows):
    """Rows are (tree, key, leaf, offered)."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(row[0], []).append(row)
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = {t: climb([r[2] for r in trees[t]]) for t in names}
    top = climb([built[t][-1][0] for t in names])
    found = []
    for number, t in enumerate(names):
        for at, (_, key, leaf, offered) in enumerate(trees[t]):
            path, value = [*beside(built[t], at), *beside(top, number)], offered or leaf
            for left, right in path:
                value = digest([*left, value, *right])
            found.append((key, leaf, built[t][-1][0], top[-1][0], digest([s for l, r in path for s in l + r]), value))
    return found


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest_equals_brute_force(spark, levels):
    draw = random.Random(5)
    sizes = {None: 1, "": 8, "a": 9, "b": 150, "é": 65, "\U0001f600": 2, "￮": 3} | {f"l{i}": 1 for i in range(6)}
    rows = [(tree, draw.choice([None, *range(-50, 1000)]), digest([str(draw.randrange(100000))]),
             digest(["changed"]) if draw.random() < .3 else None) for tree, n in sizes.items() for _ in range(n)]
    rows += rows[20:23]
    table = spark.createDataFrame([(*r, 1) for r in rows], "tree string, key long, leaf string, offered string, block int")
    got = merkle_manifest.prove_rows(table.repartition(5), levels).collect()
    order = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, got), key=order) == sorted(expected(rows), key=order)


def test_one_row_and_none(spark):
    schema = "tree string, key long, leaf string, offered string"
    one = merkle_manifest.prove_rows(spark.createDataFrame([("x", 1, "ab", None)], schema)).collect()
    assert [tuple(r) for r in one] == [(1, "ab", "ab", "ab", digest([]), "ab")]
    assert merkle_manifest.prove_rows(spark.createDataFrame([], schema)).collect() == []


def test_query_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda d, text: digest(map(part, [d.doc_id, d.source, d.lang, d.n_chars, text]))
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    rows = [(d.lang, d.doc_id, leaf(d, d.text), leaf(d, d.text and d.text.translate(lower))
             if zlib.crc32(str(d.doc_id).encode()) % 3 == 0 else None) for d in docs]
    got = queries.document_manifest(spark, small_dir).orderBy("doc_id").collect()
    assert [tuple(r)[:6] for r in got] == sorted(expected(rows))
    assert {r.verified for r in got} == {True, False}
    assert all(r.verified == (r.folded_root == r.root) for r in got)
