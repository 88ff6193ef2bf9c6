"""Jobs over the shared text, page and embedding tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (embedding_links, language_id, merkle_manifest, quality, repeat_removal, repeated_lines,
                           secret_scan, sequence_packing, shingle_join, source_mixing, token_alignment, web_archive)
from orderlens.session import checkpoint_root
from orderlens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern findings, and all spans."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s.kind != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"),
                        F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mixed = source_mixing.mix_sources(_table(spark, data_dir, "documents"), carry=("doc_id",))
    return mixed.select("row.doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is kept out of the fit."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_language_model(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return sequence_packing.pack_pieces(sequence_packing.token_pieces(_table(spark, data_dir, "documents"), path))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of three-word shingles of every document, and the component of near copies it belongs to."""
    return shingle_join.shingle_components(_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links of every vector, its component and whether it is kept."""
    return embedding_links.link_embeddings(_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new WARC files in the shared checkpoint folder and list what they hold."""
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    web_archive.write_archives(_table(spark, data_dir, "pages"), folder)
    return web_archive.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is kept out of the fit."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality_model(docs.where(~held_out), _table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one has too."""
    found = repeat_removal.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    found = token_alignment.align_tokens(_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json",
                                         f"{folder}/piece_bpe_32k.model")
    return found.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links",
                        "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash tree over all documents, checked with copies of which every third has its text changed to lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.col("text")
    leaf = lambda text: merkle_manifest.row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf(F.translate(text, upper, upper.lower())))
    rows = _table(spark, data_dir, "documents").select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"),
                                                       leaf(text).alias("leaf"), changed.alias("offered"))
    return merkle_manifest.prove_rows(rows).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that three documents or more share."""
    found = repeated_lines.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
