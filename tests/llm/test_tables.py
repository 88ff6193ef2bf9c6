"""Packing, archives, embeddings and the pipeline on small tables made up for these tests."""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pytest

import corpus_pipeline
from orderlens.llm import embedding_links, sequence_packing, source_mixing, web_archive
from orderlens.session import checkpoint_root


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_packed_tokens_equal_the_tokenizer(spark, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    texts = [None, "", "It's, fine.'s ok... a,b.c  é  x", "É, À. 12.5,3 <|endoftext|>. end", "word, " * 3000,
             *["some more words. " * n for n in range(60)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sequence_packing.pack_pieces(sequence_packing.token_pieces(docs, tokenizer, with_ids=True)).collect()
    for number, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == number), key=lambda r: r.start)
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(bytes(r.ids) for r in own) == ids
        assert all(zlib.crc32(r.ids) == r.ids_crc32 and r.doc_tokens == len(ids) // 4 for r in own)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) <= sum(ends.values()) / 2048 * 1.1 + 1


def test_patterns_cover_the_demand_with_few_sequences():
    widths, demand = np.array([3, 5, 7]), np.array([40, 60, 50])
    patterns = sequence_packing.cutting_patterns(widths, demand, 10)
    assert (sum(p * t for p, t in patterns) >= demand).all() and all(p @ widths <= 10 for p, _ in patterns)
    assert sum(t for _, t in patterns) <= 82  # 50 of 7 + 3 and 30 of 5 + 5 are the least


def test_archives_round_trip(spark):
    html = ["x" * 150, "é" * 60, "x" * 150, "short", "short", None, "", "é" * 60]
    pages = spark.createDataFrame([(i, f"http://example.org/{i} ä\r\n" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    manifest = web_archive.write_archives(pages, folder, roll_bytes=600)
    assert manifest.count() > 1 and sum(r.records for r in manifest.collect()) == len(html)
    got = {r.page_id: r for r in web_archive.read_archives(spark, folder, with_payload=True).collect()}
    first = {2: 0, 7: 1}
    for i, text in enumerate(html):
        raw = (text or "").encode()
        assert (got[i].payload_bytes, got[i].refers_to) == (len(raw), first.get(i))
        assert got[i].payload == (None if i in first else raw)


def test_equal_pages_give_equal_archives(spark):
    """Whatever the order and partitions of the input; ids are far apart, and one of them repeats."""
    html = "concat('page ', repeat(id % 40, 200))"
    pages = spark.range(3000).selectExpr("if(id % 100 = 0, 5, id * id * id) page_id", "concat('u', id) url", f"{html} html")
    written = []
    for rows in (pages, pages.repartition(7).orderBy("html")):
        folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
        manifest = web_archive.write_archives(rows, folder, roll_bytes=20_000).collect()
        assert sum(r.records for r in manifest) == 3000
        root = folder.removeprefix("file:")
        written.append({r.file: open(f"{root}/{r.file}", "rb").read() for r in manifest})
    assert len(written[0]) > 8 and written[0] == written[1]


def test_links_of_embeddings(spark):
    draw = np.random.default_rng(1)
    centre = draw.standard_normal((12, 24))
    near = np.repeat(centre, 25, axis=0) + draw.standard_normal((300, 24)) * np.tile(np.linspace(0, 0.5, 25), 12)[:, None]
    rows = [(i, [float(x) for x in v], int(i) % 2) for i, v in enumerate(near)]
    rows += [(300, None, 1), (301, [0.0] * 24, 1), (302, [float("nan")] * 24, 1), (303, rows[0][1], None),
             (304, [None] * 24, 1), (305, rows[2][1], 0), (306, [], 0)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_links.link_embeddings(docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in (300, 301, 302, 303, 304, 306))
    ids = [*range(300), 305]
    unit = np.array([rows[i][1] for i in ids])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([rows[i][2] for i in ids])
    truth = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in ids])
    assert (found <= truth).all() and found.sum() >= 0.95 * truth.sum() > 100
    assert got[305].component_id == got[2].component_id


def test_pipeline_stages(spark, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    # Texts and the credential are made up for this test.
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(0, text, "en", "a", 1), (1, text + " more", "en", "b", 1), (2, "12 34", "en", "a", 5), (3, None, None, None, 0),
            (4, "my password = abcdefgh12 stays secret", "en", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert [set(k) for k in kept] == [{0, 1, 4}, {0, 4}, {0, 4}]
    assert kept[2][4] == "my [removed] stays secret"
    folder = tmp_path / "data"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(folder / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(folder)).collect()
    plain = Tokenizer.from_file(tokenizer)
    want = {i: np.array([*plain.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t in kept[2].items()}
    assert {r.doc_id for r in pieces} <= set(want) and pieces
    assert all(bytes(r.ids) == want[r.doc_id] and r.sequence_id == 0 for r in pieces)


def test_mix_shuffles_texts_once(spark):
    docs = spark.createDataFrame([(i, "a word or two", None if i % 3 else "web") for i in range(20)],
                                 "doc_id long, text string, source string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = source_mixing.mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    ranking, joined, _ = plan.partition("SortMergeJoin")
    assert joined and "Exchange" not in ranking
