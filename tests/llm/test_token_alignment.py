"""Aligned tokens against whole texts tokenised one by one. Needs the tokenizer files of TOKENIZER_DIR."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.llm import queries, token_alignment

# Texts made up for this test: several spaces, line ends, other scripts, marks of the tokenizers themselves.
TEXTS = [None, "", " ", "\n", "ends with a space ", "  two  spaces\n\nand lines ", "wide　space e\x85 f", "a▁b",
         "<|endoftext|> <s> é́ \U0001f600 \x00 x", "café bar déjà  vu \x1c y", "tokenization of words", "tokenization of words",
         "the same words again and again " * 40, "x" * 5000, "日本語のテキスト と 空白", "don't can't we'll 12345 3.14"]


def expected(texts, first_path, second_path):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(first_path)
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=second_path)
    alphabet = token_alignment._byte_level_alphabet()
    found, counts, best = [], Counter(), defaultdict(int)
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in t) for t in a.tokens] if a else []
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append(None)
            continue
        ends, at = {}, 0
        for k, token in enumerate(a_bytes):
            at += len(token)
            ends[at] = k
        groups, links, low_a, low_b, at = [], [], 0, 0, 0
        for k, token in enumerate(b_bytes):
            at += len(token)
            if at in ends:
                groups.append(",".join(map(str, a.ids[low_a:ends[at] + 1])) + "|" + ",".join(map(str, b[low_b:k + 1])))
                links.append((a.ids[ends[at]], b[k]))
                low_a, low_b = ends[at] + 1, k + 1
        counts.update(links)
        found.append((len(a.ids), len(b), groups, links))
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (f[0], f[1], len(f[2]), len(f[3]), sum(counts[x] == best[x[1]] for x in f[3]),
             sum(counts[x] for x in f[3]), ";".join(f[2])) for f in found], counts


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def test_aligned_tokens_equal_brute_force(spark, paths):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, n int").repartition(3)
    want, counts = expected(TEXTS, *paths)
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *paths).collect()}
    assert got == dict(enumerate(want))
    assert sum(w[0] > 0 for w in want) > 10
    found = token_alignment.count_links(docs, *paths).collect()
    assert {(r.first_id, r.second_id): r.n for r in found} == counts and len(found) == len(counts)


def test_empty_table(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, *paths).collect() == []


def test_query_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    folder = os.environ["TOKENIZER_DIR"]
    want, _ = expected([d.text for d in docs], f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    found = queries.aligned_tokens(spark, small_dir).orderBy("doc_id")
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = found.collect()
    assert [tuple(r)[:7] for r in rows] == [(d.doc_id, *w[:6]) for d, w in zip(docs, want)]
    digests = spark.createDataFrame([(w[6],) for w in want], "g string").select(
        F.when(F.col("g") == "", "").otherwise(F.sha2("g", 256))).collect()
    assert [r.groups_sha256 for r in rows] == [r[0] for r in digests]
