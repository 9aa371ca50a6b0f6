"""Prepare a corpus for training: one stage after another over ``documents``.

Each stage takes (spark, docs, folder) and gets what the one before it kept,
read back from Parquet.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfdiflow.llm import byte_pair, decontamination, disclosure, jobs, language, simhash
from cfdiflow.llm.frames import read
from cfdiflow.session import stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in none of the languages that the documents' labels name."""
    return language.keep_known_languages(docs, language.learn_prototypes(docs.select("doc_id", "text", "lang")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain items of the ``benchmark`` table."""
    return decontamination.drop_leaking(docs, read(spark, folder, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take personal data, and terms that give it away, out of the texts."""
    return disclosure.sanitise(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, ids, n_tokens``: the byte-level BPE token ids of each text."""
    encoded = byte_pair.encode_documents(docs, jobs.tokenizer_file(jobs.BYTE_LEVEL_FILE))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data removal", remove_personal_data),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents that pass every stage."""
    docs = read(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
