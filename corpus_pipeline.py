"""From raw documents to training shards.

Five stages, each working on all that the one before kept: reject documents of
poor quality, keep one of each group of near copies, drop documents that contain
benchmark items, mix the sources to their target weights, and place the rest in
shards. Every stage is written as Parquet and read again by the next, so a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.llm.decontamination import drop_leaked
from salesmetrics.llm.jobs import SHARDS
from salesmetrics.llm.mixing import mixed_documents
from salesmetrics.llm.near_copies import keep_one_of_each
from salesmetrics.llm.quality import keep_good
from salesmetrics.llm.sharding import place_in_shards
from salesmetrics.session import work_path
from salesmetrics.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled good."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for."""
    return mixed_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed documents with the shard of each."""
    return place_in_shards(docs, SHARDS).select(*[F.col(f"`{c}`") for c in docs.columns if c != "shard"], "shard")


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
