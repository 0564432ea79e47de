"""The tree of all beginnings that conversations share.

A conversation is a path of turn ids, 8 bytes each. Tasks hold their share of the
paths in adaptive radix trees, which sum up everything below each node, and Spark
adds the sums of equal nodes. A node is named by the digest of its path, so the
trees of all tasks agree on it.

Sums over different nodes must count each of them once. Every node therefore
belongs to one of the paths through it, the one with the smallest digest. What
belongs to a path is its lower end. These ends are added up by themselves, and
hang, as one value each, from the node where they begin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import md5, sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.session import checkpoint_root

TURN_BYTES = 8
# Paths of so many bytes are held in one tree.
TREE_BYTES = 8 << 20


class Node:
    """A piece of path, a value, and the nodes that follow, in a layout that grows with their number.

    Up to 16 are found by a search of their first bytes, up to 48 by an index over
    all bytes, and more have a place for every byte.
    """

    __slots__ = ("piece", "value", "first", "ways")

    def __init__(self, piece: bytes, value: tuple | None = None) -> None:
        self.piece, self.value = piece, value
        self.first, self.ways = bytearray(), []

    def _place(self, byte: int) -> int:
        """Where the node that follows with ``byte`` is; -1 if there is none."""
        if self.first is None:
            return byte if self.ways[byte] else -1
        return self.first[byte] - 1 if len(self.first) == 256 else self.first.find(byte)

    def way(self, byte: int) -> Node | None:
        place = self._place(byte)
        return self.ways[place] if place >= 0 else None

    def put(self, node: Node) -> None:
        """Let ``node`` follow, in place of what begins with the same byte."""
        byte = node.piece[0]
        place = self._place(byte)
        if place >= 0:
            self.ways[place] = node
            return
        if self.first is not None and len(self.ways) == 16:
            index = bytearray(256)
            for i, b in enumerate(self.first):
                index[b] = i + 1
            self.first = index
        elif self.first is not None and len(self.ways) == 48:
            ways = [None] * 256
            for way in self.ways:
                ways[way.piece[0]] = way
            self.first, self.ways = None, ways
        if self.first is None:
            self.ways[byte] = node
            return
        self.ways.append(node)
        if len(self.first) == 256:
            self.first[byte] = len(self.ways)
        else:
            self.first.append(byte)


class RadixTree:
    """Paths of whole turns with values; ``merge`` adds up two values."""

    def __init__(self, merge: Callable[[tuple, tuple], tuple]) -> None:
        self.root, self.merge = Node(b""), merge

    def _add(self, node: Node, value: tuple | None) -> None:
        if value is not None:
            node.value = value if node.value is None else self.merge(node.value, value)

    def add(self, path: bytes, value: tuple) -> None:
        node = self.root
        while path:
            way = node.way(path[0])
            if way is None:
                node.put(Node(path, value))
                return
            same = len(commonprefix([way.piece, path]))
            if same < len(way.piece):
                fork = Node(way.piece[:same])
                way.piece = way.piece[same:]
                fork.put(way)
                node.put(fork)
                way = fork
            node, path = way, path[same:]
        self._add(node, value)

    def nodes(self) -> Iterator[tuple]:
        """(name, name of the node above, depth in turns, value of all below) at every whole turn."""
        order = [(self.root, None)]
        for node, _ in order:
            order.extend((way, node) for way in node.ways if way)
        for node, above in reversed(order):
            if above:
                self._add(above, node.value)
        root = md5(b"")
        yield root.digest(), None, 0, self.root.value
        reached = {id(self.root): (root, root.digest(), 0)}
        for node, above in order[1:]:
            digest, name, length = reached[id(above)]
            digest, done = digest.copy(), 0
            while (turn := TURN_BYTES - (length + done) % TURN_BYTES) <= len(node.piece) - done:
                digest.update(node.piece[done : done + turn])
                done += turn
                yield digest.digest(), name, (length + done) // TURN_BYTES, node.value
                name = digest.digest()
            digest.update(node.piece[done:])
            reached[id(node)] = digest, name, length + len(node.piece)


def add_up(paths: DataFrame, merge: Callable[[tuple, tuple], tuple], values: str) -> DataFrame:
    """(node, parent, depth, ``values``) for the nodes on ``paths`` (path, then the values).

    Several rows of a node may come, each with the values of some of its paths.
    """
    names = [value.split()[0] for value in values.split(", ")]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(tree: RadixTree) -> Iterator[pa.RecordBatch]:
            found = [(*node, *value) for *node, value in tree.nodes()]
            columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
            yield from pa.Table.from_arrays(columns, ["node", "parent", "depth", *names]).to_batches(20_000)

        tree, size = None, 0
        for batch in batches:
            types = [pa.binary(), pa.binary(), pa.int32(), *batch.schema.types[1:]]
            for path, *value in zip(*[c.to_pylist() for c in batch.columns]):
                tree = tree or RadixTree(merge)
                tree.add(path, tuple(value))
                size += len(path) + TURN_BYTES
                if size > TREE_BYTES:
                    yield from rows(tree)
                    tree, size = None, 0
        if tree:
            yield from rows(tree)

    return paths.select("path", *names).mapInArrow(fold, f"node binary, parent binary, depth int, {values}")


def _smaller(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def turn_paths(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """(conv_id, path, node, sizes): the path, the name of the node where it ends, and the characters of each turn."""
    turns = F.coalesce(turns_col, F.array())
    role, text = (lambda turn, c=c: F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    name = F.transform(turns, lambda turn: F.lpad(F.hex(F.xxhash64(role(turn), text(turn))), 2 * TURN_BYTES, "0"))
    return conversations.select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.unhex(F.array_join(name, "")).alias("path"),
        F.transform(turns, lambda turn: F.length(text(turn))).alias("sizes"),
    ).withColumn("node", F.unhex(F.md5("path")))


def turn_tree(paths: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``paths`` (from ``turn_paths``).

    Columns: node and parent (names; the root has no parent), depth in turns,
    conv_id (the smallest that begins so), ``n_convs``, ``n_children``, ``n_leaves``
    (nodes below without a child, the node itself included), and ``saved_chars``:
    the characters that need not be processed again if every node at or below
    this one is processed once for all its conversations.

    Null turns are no turns, a null role or text is empty, and a null id names
    nothing but its conversation counts, as does every repeated row. No
    conversations make no tree. A conversation's turns are held in one row.
    """
    checkpoint_root(paths.sparkSession)
    distinct = paths.groupBy("node", "path").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("sizes").alias("sizes")
    ).withColumnRenamed("node", "owner").checkpoint()

    found = add_up(
        distinct,
        lambda a, b: (min(a[0], b[0]), _smaller(a[1], b[1]), a[2] + b[2]),
        "owner binary, conv_id long, n_convs long",
    )
    nodes = found.groupBy("node", "parent", "depth").agg(
        F.min("owner").alias("owner"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    ).checkpoint()

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    sizes = distinct.select("owner", F.posexplode("sizes").alias("place", "size"))
    sizes = sizes.select("owner", (F.col("place") + 1).alias("depth"), F.col("size").cast("long"))
    below = Window.partitionBy("owner").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        nodes.join(children, "node", "left")
        .join(sizes, ["owner", "depth"], "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("saved", F.sum((F.col("n_convs") - 1) * F.coalesce("size", F.lit(0))).over(below))
        .withColumn("leaves", F.sum((F.col("n_children") == 0).cast("long")).over(below))
        .checkpoint()
    )
    tops = ends.groupBy("owner").agg(F.min(F.struct("depth", "saved", "leaves")).alias("top")).where("top.depth > 0")
    hanging = tops.join(distinct.select("owner", "path"), "owner").select(
        F.substring("path", F.lit(1), (F.col("top.depth") - 1) * TURN_BYTES).alias("path"), "top.saved", "top.leaves"
    )
    sums = add_up(hanging, lambda a, b: (a[0] + b[0], a[1] + b[1]), "saved long, leaves long")
    sums = sums.groupBy("node").agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))
    return ends.join(sums, "node", "left").select(
        "node",
        "parent",
        F.col("depth").cast("long").alias("depth"),
        "conv_id",
        "n_convs",
        "n_children",
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_chars"),
    )


def end_digests(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ascending ids, joined by commas, of the conversations that end at a node.

    The ids stream through the digest in order, so a group of copies of any size takes no memory.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, conv_id in zip(*[c.to_pylist() for c in batch.columns]):
                if name == node:
                    digest.update(b",%d" % conv_id)
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, sha256(b"%d" % conv_id)
            if done:
                yield pa.record_batch(list(zip(*done)), names=["node", "ends_sha256"])
        if node is not None:
            yield pa.record_batch([[node], [digest.hexdigest()]], names=["node", "ends_sha256"])

    ids = paths.where("conv_id is not null").select("node", "conv_id")
    return ids.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digests, "node binary, ends_sha256 string")
