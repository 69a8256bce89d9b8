"""Corpus jobs: each applies one operator to the whole stored table it is meant for.

Every job takes the session and a folder with the Parquet tables ``documents``, ``pages``,
``embeddings`` and ``labels``. Tokenizer files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from contrail.llm import (byte_pairs, host_reputation, language_id, mixing, near_duplicates, neighbor_graph, packing, quality_classifier,
                          quality_rules, secret_scan, token_files)
from contrail.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]
GOOD_SCORE = 0.3


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(spark_column: str, folds: int):
    """A fixed fold for each id, for holding rows out of training."""
    return F.crc32(F.col(spark_column).cast("string")) % folds


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled outcomes of pages: the number in a url's path names the document it was crawled to.

    A page is good if its document is labelled as of quality and not toxic.
    """
    host, path = host_reputation.url_parts(F.col("url"))
    crawled = pages.select(host.alias("host"), F.regexp_extract(path, r"/(\d{1,18})", 1).alias("number"))
    crawled = crawled.select("host", F.when(F.col("number") != "", F.col("number").cast("long")).alias("doc_id"))
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    return crawled.join(labels.select("doc_id", good.alias("good")), "doc_id").select("host", "good")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by url rules and host reputation."""
    pages = read_table(spark, data_dir, "pages")
    return host_reputation.filter_urls(pages, page_outcomes(pages, read_table(spark, data_dir, "labels")), URL_RULES)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets in every document; patterns and network are reported apart."""
    documents = read_table(spark, data_dir, "documents")
    found = secret_scan.find_secrets(documents, secret_scan.train_secret_network(documents))
    by_pattern = F.filter("spans", lambda span: span["kind"] != "model")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = map(counted, secret_scan.KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and report each document as read back from them."""
    return token_files.token_files(read_table(spark, data_dir, "documents"), vocabulary_path())


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return quality_rules.quality_rules(read_table(spark, data_dir, "documents"))


def round_trip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document and report digests of both."""
    return byte_pairs.round_trip_texts(read_table(spark, data_dir, "documents"), vocabulary_path()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, learning from three quarters of them."""
    documents = read_table(spark, data_dir, "documents")
    model = language_id.train_language_model(documents.where(_fold("doc_id", 4) != 2), vocabulary_path(LANGUAGE_PIECES))
    return language_id.identify_languages(documents, model).select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbor_graph.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learning from four fifths of the labelled ones."""
    labels = read_table(spark, data_dir, "labels").where(_fold("doc_id", 5) != 0)
    scored = quality_classifier.score_quality(read_table(spark, data_dir, "documents"),
                                              labels.select("doc_id", F.col("quality").alias("label")))
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85 % or more of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources of all documents to their target weights."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


@F.arrow_udf(LongType())
def _ids_crc32(ids: pa.Array) -> pa.Array:
    """The CRC-32 of each list of ids as little-endian 32-bit integers."""
    raw = memoryview(ids.flatten().to_numpy().astype("<u4").tobytes())
    ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())]) * 4
    return pa.array([zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.int64())


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and report each piece's place and checksum."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path())
    return pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         _ids_crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
