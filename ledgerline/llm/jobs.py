"""Corpus jobs: each reads its tables from a folder and returns its result over every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    centroids,
    decontaminate,
    html_text,
    minhash,
    near_passages,
    packing,
    pii,
    quality,
    repeats,
    secret_scan,
    sharding,
    warc,
)
from ledgerline.llm.words import text_key, words_of


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def trusted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Ids of documents labelled good and not toxic."""
    return read(spark, base, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts, log-likelihood score and verdict of every document."""
    return quality.score_documents(read(spark, base, "documents"), trusted_documents(spark, base))


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    return sharding.shard_documents(read(spark, base, "documents"), shards=8)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Documents packed into sequences by their words; equal texts are one duplicate cluster."""
    return packing.pack(
        docs.select("doc_id", F.size(words_of(F.col("text"))).alias("length"), "source", text_key(F.col("text")).alias("cluster"))
    )


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The sequence and position of every document's words."""
    return pack_documents(read(spark, base, "documents"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """The personal data found in every document."""
    return pii.personal_data(read(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return warc.archive_and_read(read(spark, base, "pages"))


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return minhash.near_duplicates(read(spark, base, "documents"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a test item of the benchmark."""
    return decontaminate.contaminated(read(spark, base, "documents"), read(spark, base, "benchmark"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """All stretches of repeated passages in the documents."""
    return repeats.repeated_passages(read(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read(spark, base, "pages"))


def near_duplicate_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document that shares a similar passage with another one, with its class and passages."""
    return near_passages.passage_classes(near_passages.near_passages(read(spark, base, "documents")))


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The nearest of eight centroids for every embedding."""
    return centroids.cluster_vectors(read(spark, base, "embeddings"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """The secrets found in every document."""
    return secret_scan.find_secrets(read(spark, base, "documents"))
