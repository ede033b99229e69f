"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept.  ``run`` writes every stage's result to the shared folder and
reads it back, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from creditspark.llm.language_id import fit_language_model, in_known_languages
from creditspark.llm.learning_rows import is_held_out
from creditspark.llm.mixing import mix_documents
from creditspark.llm.near_duplicates import without_near_duplicates
from creditspark.llm.packing import pack_documents
from creditspark.llm.quality_net import fit_quality_net, of_good_quality
from creditspark.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality network accepts; it learns from the labels that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out())
    return of_good_quality(docs, fit_quality_net(docs, labels))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's own languages."""
    return in_known_languages(docs, fit_language_model(docs.where(~is_held_out())))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics have their target shares of all tokens."""
    return mix_documents(docs).where("mix.sampled").drop("mix")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of fixed length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
