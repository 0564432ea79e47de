"""Exact copies found by progressively finer keys, in DataFrame functions only.

Texts can only be equal if their lengths are, then if the hashes of their first
characters are. Rows are grouped by length, the groups that have more than one
row by prefix hash, and only what is still together is compared by a digest of
the whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.session import checkpoint_root

PREFIX_CHARS = 64
# Groups of equal (length, prefix) that are broadcast; more are joined by shuffle.
BROADCAST_GROUPS = 500_000
# A group of copies is large if it holds more than one in so many of them.
LARGE_SHARE = 1_000


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest_all: bool = False,
    broadcast_groups: int = BROADCAST_GROUPS,
) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the document with the largest id stays. A null text counts
    as empty; a null id is smaller than any other. Rows that repeat both id and
    text are one document and come back once. ``text_sha256`` is null for a
    text whose length and beginning no other row shares, unless ``digest_all``
    asks for it. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix"),
    )
    # Counted per length and prefix before any shuffle, so that no length or beginning is too common.
    keys = rows.groupBy("n_bytes", "prefix").count().checkpoint()
    lengths = keys.groupBy("n_bytes").agg(F.sum("count").alias("rows")).where("rows > 1")
    together = (
        keys.where("count > 1")
        .join(lengths, "n_bytes", "left_semi")
        .select("n_bytes", "prefix", F.lit(True).alias("compare"))
        .checkpoint()
    )
    digest = F.sha2("text", 256)
    if digest_all:  # before the join, which then moves no text
        rows = rows.select("id", "n_bytes", "prefix", digest.alias("sha"))
    small = together.count() <= broadcast_groups
    tagged = rows.join(F.broadcast(together) if small else together, ["n_bytes", "prefix"], "left")
    sha = F.col("sha") if digest_all else F.when(F.col("compare"), digest)
    tagged = tagged.select("id", sha.alias("sha"), F.coalesce("compare", F.lit(False)).alias("compare")).checkpoint()
    alone = tagged.where("not compare").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha"
    )
    copies = tagged.where("compare").select("id", "sha").distinct().checkpoint()
    groups = copies.groupBy("sha").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).checkpoint()
    # Fewer than LARGE_SHARE groups can be this large: they meet their rows by broadcast, where these are.
    large = F.col("group_size") * LARGE_SHARE > copies.count()
    among_large = F.broadcast(groups.where(large))
    compared = (
        copies.join(among_large, "sha")
        .unionByName(copies.join(among_large, "sha", "left_anti").join(groups.where(~large), "sha"))
        .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "sha")
    )
    return alone.unionByName(compared).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256")
    )
