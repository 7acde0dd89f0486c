"""Corpus jobs over a folder of input tables (``documents``, ``benchmark``, one Parquet table each).

The tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm import bpe_codec, decontaminate, fill_middle, language_id, sequence_files, simhash, stream_dedup, suffix_index
from questline.llm import line_dedup as repeated_lines
from questline.llm import token_counts as counts


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return counts.token_counts(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    found = stream_dedup.exact_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, distance=2)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark items, and in how many items."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def bpe_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe_codec.encoding_digests(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit(docs.filter(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def sequence_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as files of equal-length token sequences; return where each document lies in them."""
    docs = _table(spark, data_dir, "documents")
    files = sequence_files.write_sequences(docs, _tokenizer("byte_bpe_50k.json"))
    return sequence_files.read_documents(files, docs.schema["doc_id"])


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without line passages that stand earlier in the corpus."""
    return repeated_lines.without_repeated_lines(_table(spark, data_dir, "documents"))


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of the text restored from that."""
    made = fill_middle.restored(fill_middle.fill_in_middle(_table(spark, data_dir, "documents")))
    digests = [F.sha2(column, 256).alias(f"{name}_sha256") for column, name in (("output", "output"), ("restored", "restored"))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in passages of 400 bytes that occur again, and a digest of the rest."""
    found = suffix_index.without_repeated_passages(_table(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
