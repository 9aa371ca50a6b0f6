"""The corpus operations applied to a folder of Parquet tables.

Every function takes (spark, folder) and reads ``documents``, ``pages`` or
``benchmark`` whole.  Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cfdiflow.llm import archives, byte_pair, decontamination, disclosure, host_trust, language, ranked_search, repeats, simhash, source_mix, token_store, weighted_fingerprints
from cfdiflow.llm.frames import read
from cfdiflow.session import work_dir

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
WORD_FILE = "word_bpe_49k.json"
# Token that ends every stored document.
END_ID = 2

# Which pages a crawl may use: a host with all its subdomains, and a path.
PAGE_RULES = """
    VALUES ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/')
    AS rules(verdict, host, path)
"""


def tokenizer_file(name: str) -> str:
    """Content of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    The ids are digested as decimal numbers joined by commas.
    """
    description = tokenizer_file(BYTE_LEVEL_FILE)
    encoded = byte_pair.encode_documents(read(spark, folder, "documents"), description)
    return byte_pair.decode_documents(encoded, description).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and the terms that give it away in every document.

    Spans are written as ``kind:start:end`` and joined by commas, all of them
    in ``spans`` and those of the four fixed kinds as a digest.
    """
    found = disclosure.find_disclosures(read(spark, folder, "documents"))

    def written(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    def listed(kinds: Iterable[str]) -> Column:
        return F.concat_ws(",", *map(written, kinds))

    return found.select(
        "doc_id", *[F.size(k).cast("bigint").alias(f"n_{k}") for k in disclosure.PATTERNS],
        F.sha2(listed(disclosure.PATTERNS), 256).alias("base_sha256"), listed(disclosure.KINDS).alias("spans"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth is held out from learning."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    prototypes = language.learn_prototypes(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language.identify(docs, prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark, and which."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def benchmark_searches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return ranked_search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes into a mix of all sources."""
    return source_mix.words_taken(read(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page, by rules or else by its host's links."""
    return host_trust.judge_pages(read(spark, folder, "pages"), spark.sql(PAGE_RULES))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and read them back."""
    written = archives.write_archives(read(spark, folder, "pages"), work_dir(spark, "warc"))
    return archives.read_archives(written).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' tokens to addressable files and read them back."""
    files = token_store.write_tokens(read(spark, folder, "documents"), tokenizer_file(WORD_FILE), END_ID, work_dir(spark, "tokens"))
    return token_store.read_tokens(files)


def fingerprint_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted fingerprints of every document, its edited text and the next."""
    return weighted_fingerprints.compare_with_edits(read(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return repeats.remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
