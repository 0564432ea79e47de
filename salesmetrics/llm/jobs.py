"""Runnable corpus jobs: one function per task, taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.llm.decontamination import leaked_items
from salesmetrics.llm.exact_copies import exact_copies
from salesmetrics.llm.language_model import score_texts, train_pairs
from salesmetrics.llm.mixing import mix_sources
from salesmetrics.llm.near_copies import near_copies
from salesmetrics.llm.quality import resample
from salesmetrics.llm.repeated_text import remove_repeats
from salesmetrics.llm.sharding import place_in_shards
from salesmetrics.llm.toxicity import score_toxicity, train_toxicity
from salesmetrics.llm.url_rules import judge_urls
from salesmetrics.sources.tables import read_table

SHARDS = [f"shard-{i:04d}" for i in range(256)]
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the equal text that stays, how many are equal, and the text's digest."""
    return exact_copies(read_table(spark, data_dir, "documents"), digest_all=True)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target in words, and the words taken."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its shard and its size in bytes."""
    placed = place_in_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "shard", F.octet_length(F.coalesce("text", F.lit(""))).alias("n_bytes"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: host, path, the rule that decides and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity score, learned from the four fifths of the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of the item's words."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its importance for a corpus like the good documents, and whether it is drawn."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))[0]


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the group of near copies (by word pairs) that it belongs to, and whether it stays."""
    return near_copies(read_table(spark, data_dir, "documents"), words=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the bytes and stretches that smaller documents hold already, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its log10 probability, by a model of the four fifths of documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    model = train_pairs(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
