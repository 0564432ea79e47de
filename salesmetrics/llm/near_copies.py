"""Near copies by bottom-k sketches of word shingles.

One hash function orders all shingles. The sketch of a document keeps its ``k``
smallest shingle hashes. Documents whose sketches share a retained value meet
in that value's inverted list. The sketch of both documents' union then
estimates their similarity, and the full shingle sets decide.

Documents with the same set are one class from the start, and within a list all
members are compared with one pivot instead of with each other, so large groups
of copies cost no more than their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.llm.steps import free_finished_shuffles
from salesmetrics.llm.words import mix, shingles_of, text_slices, words_of
from salesmetrics.operators.projections import bounded_broadcast
from salesmetrics.session import checkpoint_root

SKETCH = 48
# Retained values that two similar documents share at least. With 48 values and a similarity
# of 0.8 about 38 are shared; fewer than 24 happen about once in a million pairs.
SHARED = 24
# How many members of an inverted list all others are compared with, round by round.
PIVOTS = (1, 8)
# Estimates this far below the wanted similarity (five standard errors) are not checked further.
MARGIN = 0.3


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text as positive 63-bit hashes."""
    for slice_ in text_slices(texts):
        hashes, first = shingles_of(words_of(slice_), words)
        hashes = (hashes >> np.uint64(1)).view(np.int64)
        for i in range(len(slice_)):
            yield np.unique(hashes[first[i] : first[i + 1]])


def sketches(docs: DataFrame, id_col: str, text_col: str, words: int, full: bool = False) -> DataFrame:
    """(id, size, node, sketch): set size, a 64-bit name of the set, and its smallest hashes.

    With ``full`` the sketch is the whole set. A set without shingles has no name.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, node, kept = [], [], []
            for hashes in shingle_sets(batch.column(1), words):
                size.append(len(hashes))
                node.append(int(mix(mix(hashes.view(np.uint64)).sum(keepdims=True)).view(np.int64)[0]) if len(hashes) else None)
                kept.append(hashes if full else hashes[:SKETCH].copy())  # a view would hold on to the whole set
            columns = [batch.column(0), pa.array(size, pa.int64()), pa.array(node, pa.int64())]
            yield pa.record_batch([*columns, pa.array(kept, pa.list_(pa.int64()))], names=["id", "size", "node", "sketch"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sketch, f"id {kind}, size long, node long, sketch array<long>")


def inverted_lists(sets: DataFrame, similarity: float) -> DataFrame:
    """(value, node, rank, size): lists of retained values in which every two similar sets meet.

    ``rank`` is how many retained values other sets have too: most in the text that
    a group of copies derives from, which therefore makes the best pivot.

    Two similar sets share many retained values, so they also share one of the
    rarest of each. Only these are listed, and common phrases, however many
    documents have them, list nothing. Up to a size at which no similar set is
    cut by its sketch this is exact. A value counts as shared only with sets of a
    size that allows for the similarity. In a large corpus most sets that have a
    value in common are of unlike sizes and meet by chance.
    """
    values = sets.select("node", "size", F.explode("sketch").alias("value"))
    by_size = Window.partitionBy("value").orderBy("size")
    smaller, larger = F.lag("size").over(by_size), F.lead("size").over(by_size)
    fits = (smaller >= F.col("size") * similarity - 1e-6) | (F.col("size") >= larger * similarity - 1e-6)
    sets_with_it = F.count(F.lit(1)).over(Window.partitionBy("value"))
    shared = values.select("*", fits.alias("fits"), sets_with_it.alias("count")).where("fits")
    kept = F.least("size", F.lit(SKETCH))
    rarest = (
        F.when(F.col("size") <= similarity * SKETCH, kept - F.ceil(F.col("size") * similarity - 1e-9)).otherwise(kept - SHARED) + 1
    )
    listed = (
        shared.groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("values"))
        # values that no other set of such a size retains are the rarest of all
        .withColumn("n", (rarest - (kept - F.size("values"))).cast("int"))
        .where("n > 0")
        .select("node", "size", F.size("values").alias("rank"), F.explode(F.slice("values", 1, F.col("n"))).alias("listed"))
        .select("node", "rank", F.col("size").cast("int").alias("size"), "listed.value")
    )
    return listed.withColumn("fits", fits).where("fits").select("value", "node", "rank", "size")


def estimated(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) the sketch of whose union allows for the similarity."""
    a = sets.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a"))
    b = sets.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.array_intersect("union", F.array_intersect("sketch_a", "sketch_b"))
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .withColumn("union", union)
        .where(F.size(both) >= F.size("union") * (similarity - MARGIN))
        .select("a", "b")
    )


def full_sets(nodes: DataFrame, docs: DataFrame, sets: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(node, set) with all shingles of the sets named by ``nodes``; other sets and repeats may come along."""
    wanted = sets.join(nodes, "node", "left_semi").select(F.col("id").alias("_id"))
    texts = docs.select(id_col, text_col).join(bounded_broadcast(wanted), F.col(id_col).eqNullSafe(F.col("_id")), "left_semi")
    return sketches(texts, id_col, text_col, words, full=True).select("node", F.col("sketch").alias("set")).checkpoint()


def confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have the wanted similarity."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(full.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
        .join(full.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
        .where(common * 100 >= (F.size("set_a") + F.size("set_b") - common) * percent)
        .select("a", "b")
        .distinct()
    )


def possible_pairs(full: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of full sets in different components that can still be similar; loses none.

    With shingles in order of rarity, two sets that have no shingle in common
    before a certain place can at most share what follows it. In a large group
    of copies this rules out nearly all pairs that are not similar.
    """
    values = full.dropDuplicates(["node"]).select("node", F.size("set").alias("size"), F.explode("set").alias("value"))
    often = values.groupBy("value").count().where("count > 1")
    ranked = (
        values.join(often, "value", "left")
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(1)).alias("count"), "value"))).alias("values"))
    )
    first = (F.col("size") - F.ceil(F.col("size") * percent / 100 - 1e-9) + 1).cast("int")
    listed = (
        ranked.select("node", "size", F.posexplode(F.slice("values", 1, first)).alias("place", "listed"))
        .where("listed.count > 1")
        .join(roots, "node", "left")
        .select("node", "size", F.coalesce("root", "node").alias("root"), "listed.value", (F.col("size") - F.col("place")).alias("rest"))
        .checkpoint()
    )
    a, b = (listed.select("value", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "size", "root", "rest")]) for x in "ab")
    reach = F.least("rest_a", "rest_b") * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
    return (
        a.join(b, (a["value"] == b["value"]) & (F.col("node_a") < F.col("node_b")) & (F.col("root_a") != F.col("root_b")) & reach)
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
        .distinct()
    )


def connected(links: DataFrame) -> DataFrame:
    """(node, root): every node of ``links`` (a, b) with the smallest node it can reach.

    Stars are formed around ever smaller nodes until nothing changes; the number
    of rounds grows with the logarithm of the longest path.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u <> v")
        edges = small.union(least.select("u", "least")).distinct().checkpoint()
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            stars = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            return stars.union(edges.select("v", "v").distinct()).checkpoint()
        before = now


def near_copies(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``percent`` of the union of their sets of
    ``words``-word shingles is common to both. ``component_id`` is the smallest
    id reachable over links. A text with fewer words is one shingle; one
    without words, or null, has none and no links. Documents without an id take
    part, but only name a component if none in it has one.
    """
    checkpoint_root(docs.sparkSession)
    similarity = percent / 100
    rows = sketches(docs, id_col, text_col, words).checkpoint()
    sets = (
        rows.where("node is not null")
        .groupBy("node", "size")
        .agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
        .checkpoint()
    )
    rows = rows.select("id", "size", "node").checkpoint()  # the sketches stay with the sets only
    free_finished_shuffles(docs.sparkSession)
    lists = inverted_lists(sets, similarity).withColumn("root", F.col("node")).checkpoint()
    free_finished_shuffles(docs.sparkSession)
    roots = sets.select("node", F.col("node").alias("root")).limit(0)
    for n in PIVOTS:
        # All members of a list are compared with its pivots. The others stay in the list for another
        # look only if it does not lie in one component then.
        part = F.pmod(F.xxhash64("node", F.lit(n)), F.lit(n))
        pivots = lists.groupBy("value", part.alias("part")).agg(F.max(F.struct("rank", "node", "root", "size")).alias("pivot"))
        pivots = pivots.select("value", *[F.col(f"pivot.{c}").alias(x) for c, x in (("node", "a"), ("root", "root_a"), ("size", "size_a"))]).checkpoint()
        pairs = (
            lists.join(pivots, "value")
            .where("root <> root_a")
            # sets of too different sizes can't be similar; most that meet by chance go here, before their sketches are read
            .where(F.least("size", "size_a") >= F.greatest("size", "size_a") * similarity - 1e-6)
            .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))
            .distinct()
        )
        likely = estimated(pairs, sets, similarity).checkpoint()
        free_finished_shuffles(docs.sparkSession)
        ends = likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct()
        links = confirmed(likely, full_sets(ends, docs, sets, id_col, text_col, words), percent)
        roots = connected(links.union(roots.select("node", "root")))
        del links  # and with it the full sets
        free_finished_shuffles(docs.sparkSession)
        rest = (
            lists.join(pivots.select("value", F.col("a").alias("node")), ["value", "node"], "left_anti")
            .drop("root")
            .join(roots, "node", "left")
            .select("value", "node", "rank", "size", F.coalesce("root", "node").alias("root"))
        )
        split = rest.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        lists = rest.join(split.select("value"), "value", "left_semi").checkpoint()
        free_finished_shuffles(docs.sparkSession)
    if lists.head(1):  # what no pivot has settled is compared by full sets
        full = full_sets(lists.select("node").distinct(), docs, sets, id_col, text_col, words)
        links = confirmed(possible_pairs(full, roots, percent), full, percent)
        roots = connected(links.union(roots.select("node", "root")))
    groups = sets.select("node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = groups.groupBy("root").agg(F.min("id").alias("component_id"))
    named = groups.join(first, "root").select("node", "component_id")
    return (
        rows.join(named, "node", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("size").alias("n_shingles"),
            F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies; all columns stay.

    Rows that repeat an id and a text come back once; one id may stand for
    several texts, which are judged one by one. Documents without an id cannot be
    told apart and all stay.
    """
    key = F.struct(F.col(id_col).alias("key_id"), F.xxhash64(text_col).alias("key_text"))
    keyed = docs.select(F.when(F.col(id_col).isNotNull(), key).alias("key"), F.col(text_col).alias("text"))
    found = near_copies(keyed, words, percent, "key", "text").where("key is not null").checkpoint()

    def among(keys: DataFrame, rows: DataFrame, how: str) -> DataFrame:
        keys = bounded_broadcast(keys)
        same = (rows[id_col] == keys["key_id"]) & (F.xxhash64(rows[text_col]) == keys["key_text"])
        return rows.join(keys, same, how)

    left = among(found.where("not kept").select("key.*").distinct(), docs, "left_anti")
    repeated = found.where("kept").groupBy("key").count().where("count > 1").select("key.*").checkpoint()
    if not repeated.head(1):
        return left
    once = among(repeated, left, "left_semi").dropDuplicates([id_col, text_col])
    return among(repeated, left, "left_anti").unionByName(once)
