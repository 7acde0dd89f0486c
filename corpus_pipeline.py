"""From raw documents to tokenised training text, stage by stage.

Each stage reads what the one before it wrote and passes on the documents it
keeps; the last returns token ids and the text they decode to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm import bpe_codec, decontaminate, language_id, simhash, stream_dedup
from questline.llm.frames import written


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, which fills in a missing ``lang``.

    Null texts and those without a letter go, and only those if no document
    has a language label.  Repeated rows all stay; other columns are kept.
    """
    model = language_id.fit(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    told, share = "told language", "share of told language"  # unlike any column of a document
    found = language_id.identify(docs, model, lang_pred=told, score=share).filter(F.col(told) != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", told)).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, white space aside; of repeated rows one stays, of null texts too."""
    return stream_dedup.without_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.  Null ids stay."""
    return simhash.without_near_duplicates(docs, shingle_words=3, distance=2)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark.  Null texts hold none; an empty benchmark drops nothing."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to; none for null and empty texts."""
    return bpe_codec.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identified),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_contents),
    ("decontamination", decontaminated),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
