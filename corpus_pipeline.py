"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and its decisions take effect:
rejected documents, further copies and contaminated documents go, personal data is replaced.
Every stage's result is saved to shared storage and read back by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import decontaminate, jobs, minhash, pii, quality
from ledgerline.session import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.score_documents(docs, jobs.trusted_documents(spark, sf_dir), carry=True).where("kept").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each near-duplicate class."""
    classes = minhash.near_duplicates(docs)
    return docs.join(classes.where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no test item of the benchmark."""
    found = decontaminate.contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence and position of every document."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    result = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = saved(stage(spark, result, sf_dir), name.replace(" ", "-"))
    return result
