"""Packing documents into shards of equal size without splitting groups of equal texts.

Groups enter the shards by best-fit decreasing: the largest first, each into
the fullest shard that still has room, found in a balanced tree of the room
left. The capacity is the smallest for which the wanted number of shards is
enough, so the shards come out nearly equal.

Packing is serial, so it must not see every group. Groups above a small
fraction of a shard are packed one by one; there can be only so many of them.
The rest are first gathered by hash into parcels, a bounded number per shard.
At most ``2 * PARCELS * shards`` sizes reach the driver, whatever the input.

A group larger than a fair share (a text with very many copies) gets a shard
of its own, and the others share the rest equally.

Odd rows: a null text counts as an empty one. An empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.joins import settled
from tillroll.operators.sequence import with_row_number
from tillroll.tables import read_table

SHARDS = 16
#: Hash parcels per shard, and the fraction of a shard from which a group is packed by itself.
PARCELS = 256


class Rooms:
    """Shards ordered by the room they have left: a balanced tree of two levels whose leaves split as they fill."""

    LEAF = 512

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = [[]]

    def add(self, room: int, shard: int) -> None:
        at = min(bisect_left(self.leaves, [(room, shard)]), len(self.leaves) - 1)
        if at and self.leaves[at][:1] > [(room, shard)]:
            at -= 1
        leaf = self.leaves[at]
        insort(leaf, (room, shard))
        if len(leaf) > self.LEAF:
            self.leaves[at : at + 1] = [leaf[: self.LEAF // 2], leaf[self.LEAF // 2 :]]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``."""
        at = bisect_left(self.leaves, [(size, -1)])
        for k in (at - 1, at):
            if 0 <= k < len(self.leaves):
                i = bisect_left(self.leaves[k], (size, -1))
                if i < len(self.leaves[k]):
                    found = self.leaves[k].pop(i)
                    if not self.leaves[k] and len(self.leaves) > 1:
                        del self.leaves[k]
                    return found
        return None


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Shard of each size, for sizes in decreasing order; a size above ``capacity`` gets a shard of its own."""
    rooms, opened, out = Rooms(), 0, []
    for size in sizes:
        room, shard = rooms.take(size) or (max(capacity, size), opened)
        opened += shard == opened
        rooms.add(room - size, shard)
        out.append(shard)
    return out


def pack(sizes: list[int], shards: int) -> list[int]:
    """Shard of each size, for sizes in decreasing order, in exactly ``shards`` shards of nearly equal size."""
    alone, rest = 0, sum(sizes)
    while alone < min(shards - 1, len(sizes)) and sizes[alone] * (shards - alone) > rest:
        rest -= sizes[alone]
        alone += 1
    own, sizes, left = list(range(alone)), sizes[alone:], shards - alone
    low = high = max([-(-rest // left), *sizes[:1]])
    while max(best_fit(sizes, high), default=0) >= left:
        low, high = high + 1, high + max(1, high // 64)
    while low < high:
        middle = (low + high) // 2
        if max(best_fit(sizes, middle), default=0) < left:
            high = middle
        else:
            low = middle + 1
    return own + [alone + shard for shard in best_fit(sizes, high)]


def text_bytes(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def with_shard(docs: DataFrame, shards: int = SHARDS, size: Column | None = None) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, with its ``size`` and ``shard``; rows of equal ``text`` stay together.

    ``size`` defaults to the UTF-8 bytes of the text plus 1.
    """
    size = text_bytes() + 1 if size is None else size
    parcel = F.pmod(F.xxhash64("key"), F.lit(PARCELS * shards)).cast("string")
    key = F.sha2(F.coalesce("text", F.lit("")), 256)
    groups = settled(docs.select(key.alias("key"), size.alias("size")).groupBy("key").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    # Fewer than PARCELS * shards groups can be larger than this.
    is_large = F.col("size") * (PARCELS * shards) > total
    items = groups.select(F.when(is_large, F.col("key")).otherwise(parcel).alias("item"), "size")
    sizes = sorted(((n, item) for item, n in items.groupBy("item").agg(F.sum("size")).collect()), reverse=True)
    packed = list(zip((item for _, item in sizes), pack([n for n, _ in sizes], shards), strict=True))
    spark = docs.sparkSession
    placed = spark.createDataFrame(packed, "item string, shard int")
    by_parcel = placed.where(F.length("item") < 64).select(F.col("item").alias("parcel"), F.col("shard").alias("by_parcel"))
    by_key = placed.where(F.length("item") == 64).select(F.col("item").alias("key"), F.col("shard").alias("by_key"))
    return (
        docs.select(F.struct("*").alias("doc"), size.alias("size"), key.alias("key"))
        .withColumn("parcel", parcel)
        .join(F.broadcast(by_key), "key", "left")
        .join(F.broadcast(by_parcel), "parcel", "left")
        .select("doc", "size", F.coalesce("by_key", "by_parcel").alias("shard"))
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 16 shards of nearly equal bytes, with its place in the shard."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    placed = with_shard(docs).select(
        "doc.doc_id",
        "size",
        F.crc32(F.coalesce("doc.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    numbered = with_row_number(placed, "shard", ["doc_id", "text_crc32"], "slot")
    return numbered.withColumns({"slot": F.col("slot").cast("long") - 1, "grown_shard": F.lit(None).cast("int")})
