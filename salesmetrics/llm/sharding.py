"""Placing documents in shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming its next free slot, so all get the
same number of slots, give or take one. A document goes to the shard that owns
the slot of its hash. When a shard is added or removed, few documents move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def slot_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index in ``shards`` of each slot's owner; ``slots`` is a prime above the number of shards."""
    if not 0 < len(shards) < slots or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime number above the number of shards, and there must be a shard")
    if len(set(shards)) != len(shards):
        raise ValueError("shard names must differ")
    wish, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        wish.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner, free = [-1] * slots, slots
    while True:
        for i in range(len(shards)):
            while owner[wish[i]] >= 0:
                wish[i] = (wish[i] + step[i]) % slots
            owner[wish[i]] = i
            free -= 1
            if not free:
                return owner


def place_in_shards(
    docs: DataFrame,
    shards: Sequence[str],
    slots: int = SLOTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_col: str = "shard",
) -> DataFrame:
    """``docs`` with the name of each row's shard in ``shard_col`` (replaced if it exists).

    The id decides, so rows with the same id meet in one shard. Rows without an
    id are spread by their text. The table has ``slots`` rows and is broadcast.
    """
    owners = docs.sparkSession.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(slot_table(shards, slots))], "_slot long, _owner string"
    )
    kept = [docs[f"`{c}`"] for c in docs.columns if c != shard_col]
    by = F.when(docs[id_col].isNotNull(), F.xxhash64(docs[id_col])).otherwise(F.xxhash64(docs[text_col]))
    rows = docs.select(F.struct(*kept).alias("_row"), F.pmod(by, F.lit(slots)).alias("_slot"))
    return rows.join(F.broadcast(owners), "_slot").select("_row.*", F.col("_owner").alias(shard_col))


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 8, shard_col: str = "shard") -> None:
    """Write a new folder with one sub-folder per shard, each of ``files_per_shard`` files at most."""
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in placed.columns]), F.lit(files_per_shard))
    placed.repartition(F.col(shard_col), salt).write.mode("errorifexists").partitionBy(shard_col).parquet(path)
