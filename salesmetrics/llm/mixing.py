"""Mixing sources to target weights with hash thresholds.

Every document has a fixed hash. A source gives the documents whose hash lies
under its threshold, so a filter mixes the corpus without sorting it. The
threshold comes from a histogram of words by hash bucket: the bucket in which
the budget ends is split into finer buckets, again and again, until it holds a
single document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.operators.ordering import dense_codes
from salesmetrics.operators.projections import bounded_broadcast
from salesmetrics.session import checkpoint_root

# Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
LEVEL_BITS = 12


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """(source, source_size, target): how many words each source gives.

    ``sizes`` has one row per source. Sources in code-point order, null last,
    take the ``weights`` in turn and divide ``share`` of all words by them. A
    target stops at ``max_repeats`` times its source's size and what is above
    goes to the others by weight.
    """
    codes = dense_codes(sizes.select(F.lit("").alias("all"), "source"), "all", "source").select("source", "code")
    last = sizes.where("source is not null").count()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("code") % len(weights) + 1).cast("int"))
    known = (
        sizes.join(codes, "source", "left")
        .withColumn("code", F.coalesce("code", F.lit(last)))
        .select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeats).alias("most"))
        .checkpoint()
    )
    budget = share * (known.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, F.lit(False)
    while True:  # a round ends with at least one more full source; only three sums reach the driver
        taken, free, n = known.agg(
            F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight"))), F.count(F.when(full, 1))
        ).first()
        if not free:
            level = float("inf")
            break
        level = (budget - (taken or 0)) / free
        full = F.col("most") <= F.lit(level) * F.col("weight")
        if known.where(full).count() == n:
            break
    return known.select("source", "source_size", F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def hash_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold): rows (source, size, h) with h below it come nearest to (source, budget)."""
    state = budgets.select("source", "budget", F.lit(0).cast("long").alias("bucket")).checkpoint()
    for used in range(LEVEL_BITS, HASH_BITS + 1, LEVEL_BITS):
        rest = HASH_BITS - used
        inside = rows.join(
            bounded_broadcast(state.select(F.col("source").alias("of"), "budget", "bucket")),
            F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("h", rest + LEVEL_BITS) == F.col("bucket")),
        )
        finer = inside.groupBy("source", F.shiftright("h", rest).alias("bucket")).agg(
            F.first("budget").alias("budget"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")
        )
        # at most 2 ** LEVEL_BITS buckets for each source
        running = Window.partitionBy("source").orderBy("bucket")
        state = (
            finer.withColumn("end", F.sum("size").over(running))
            .withColumn("left", F.col("budget") - F.col("end") + F.col("size"))
            .where(F.col("left") >= 0)
            .groupBy("source")
            .agg(F.max(F.struct("bucket", "left", "size", "rows")).alias("last"))
            .select("source", "last.bucket", F.col("last.left").alias("budget"), "last.size", "last.rows")
            .checkpoint()
        )
        if not state.where("rows > 1").head(1):
            break
    return state.select(
        "source",
        F.shiftleft(F.col("bucket") + (F.col("budget") * 2 >= F.col("size")).cast("long"), rest).alias("threshold"),
    )


def document_hash(id_col: str, text_col: str):
    """60 bits that decide when a document is taken; the same on every run."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))), 64 - HASH_BITS)


def repeats_by_source(rows: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """(source, source_size, target, passes, threshold) from rows (source, size, h).

    A document is taken ``passes`` times, and once more if its hash is below the threshold.
    """
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes).checkpoint()
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    thresholds = hash_thresholds(rows, targets.select("source", rest.alias("budget")))
    threshold = F.when(F.col("passes") < max_repeats, F.col("threshold")).otherwise(0)
    return (
        targets.join(thresholds.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("source", "source_size", "target", "passes", threshold.alias("threshold"))
        .checkpoint()
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: id, source, size, source_size, target, repeats and taken.

    ``repeats`` says how often the mix takes the document, ``taken`` how many
    words that gives. A source whose target is above its size gives every
    document once and some twice. A null or empty text has size 0. Rows that
    repeat id and text share a hash and are taken together; reruns agree.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        document_hash(id_col, text_col).alias("h"),
    ).checkpoint()
    plan = repeats_by_source(rows, weights, share, max_repeats).withColumnRenamed("source", "of")
    return (
        rows.join(bounded_broadcast(plan), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("repeats", F.col("passes") + (F.col("h") < F.col("threshold")).cast("long"))
        .select(
            F.col("id").alias(id_col),
            F.col("source").alias(source_col),
            "size",
            "source_size",
            "target",
            "repeats",
            (F.col("size") * F.col("repeats")).alias("taken"),
        )
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it. Texts are filtered, not shuffled."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col(source_col).alias("source"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        document_hash(id_col, text_col).alias("h"),
    ).checkpoint()
    plan = repeats_by_source(rows, weights, share, max_repeats).select(
        F.col("source").alias("_of"), F.col("passes").alias("_passes"), F.col("threshold").alias("_threshold")
    )
    whole = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row")
    tagged = docs.select(whole, docs[source_col].alias("_source"), document_hash(id_col, text_col).alias("_h"))
    times = F.col("_passes") + (F.col("_h") < F.col("_threshold")).cast("long")
    return (
        tagged.join(bounded_broadcast(plan), F.col("_source").eqNullSafe(F.col("_of")))
        .select("_row", F.explode(F.array_repeat(F.lit(0), times.cast("int"))).alias("_n"))
        .select("_row.*")
    )
