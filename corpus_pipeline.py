"""Turn a table of documents into training tokens, stage by stage.

Each stage takes (spark, documents, data_dir) and returns the next table; all but the last keep the
columns of ``documents``. ``run`` stores every stage's table in the shared folder that
``spark.checkpoint.dir`` names and goes on from the stored one, so a lost executor costs one stage's
tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import byte_pairs, language_id, mixing, near_duplicates, secret_scan
from contrail.llm.jobs import LANGUAGE_PIECES, vocabulary_path
from contrail.session import fresh_dir
from contrail.sources.tables import read_table


def keep_known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text or letters, or in no language that the corpus is labelled with."""
    model = language_id.train_language_model(documents, vocabulary_path(LANGUAGE_PIECES))
    return language_id.keep_identified(documents, model)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % or more of its five-word shingles."""
    stored = fresh_dir(spark, "keyed-documents")  # doc_id may repeat or be null, so every row gets a key
    documents.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")).write.parquet(stored)
    rows = spark.read.parquet(stored)
    groups = near_duplicates.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "row.text"))
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = (rows.select("row_key", "row.doc_id").join(groups.select(F.col("doc_id").alias("row_key"), "component_id"), "row_key")
            .groupBy("component_id").agg(smallest.alias("kept")).select("kept.row_key"))
    return rows.join(kept, "row_key", "left_semi").select("row.*")


def redact_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder."""
    redacted = secret_scan.redact_secrets(documents, secret_scan.train_secret_network(documents))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that the sources reach their target weights."""
    mixed = mixing.mix_sources(documents, whole_rows=True).where("passes > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("passes")))).select("row.*")


def encode_tokens(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts: ``doc_id``, ``ids`` and the ``text`` that they decode to."""
    return byte_pairs.round_trip_texts(documents, vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``data_dir`` and return the last one's table."""
    documents, work = read_table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, documents, data_dir).write.parquet(f"{work}/{name}")
        documents = spark.read.parquet(f"{work}/{name}")
    return documents
