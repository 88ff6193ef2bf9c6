"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and is written before
the next one starts, so that a failure costs one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import language_id, secret_scan, sequence_packing, shingle_join, source_mixing
from orderlens.session import checkpoint_root
from orderlens.sources.tables import table_path


def set_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the predicted language to `lang`; documents without any letter go."""
    found = language_id.identify_languages(docs, language_id.fit_language_model(docs)).where("score > 0")
    return found.select(*[F.col("lang_pred" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word shingles overlap by 80 % or more."""
    return shingle_join.drop_near_duplicates(docs, percent=80, words=5)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secret_scan.redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their shares."""
    return source_mixing.repeat_rows(source_mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every piece of every document, with its token ids, its place in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return sequence_packing.pack_pieces(sequence_packing.token_pieces(docs, path, with_ids=True))


STAGES = [
    ("languages", set_languages),
    ("near_copies", drop_near_copies),
    ("secrets", remove_secrets),
    ("mix", mix_to_weights),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`; each result is written to the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
